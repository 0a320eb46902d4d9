SELECT method AS payment_method, n AS orders, (cents * 0.01)::DECIMAL(22, 2) AS total_value,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(12, 2) AS avg_order_value,
       amounts[(n + 1) // 2] AS median_order_value
FROM (
    SELECT coalesce(word, payment_method) AS method, count(*) AS n,
           (sum(total_amount) * 100)::BIGINT AS cents, list_sort(list(total_amount)) AS amounts
    FROM silver_orders
    LEFT JOIN (
        VALUES ('CRD', 'Card'), ('BNK', 'Bank Transfer'), ('VCH', 'Gift Voucher'),
               ('INV', 'Invoice'), ('DOOR', 'Pay At Door')
    ) words(code, word) ON code = payment_method AND datasource = 'store-b'
    WHERE NOT is_quarantined
    GROUP BY ALL
)
