WITH dated AS (
    SELECT name, batch_date,
           coalesce(fields ->> 'modified_date', fields ->> 'update_dt', fields ->> 'insert_date',
                    fields ->> 'create_dt')::DATE AS changed_on,
           unnest([0, 7, 30, 90, 180]) AS lookback_days
    FROM store_rows
    WHERE batch_date IS NOT NULL
), copied AS (
    SELECT *,
           (SELECT count(*)
            FROM run_days
            WHERE run_day >= batch_date AND changed_on + lookback_days >= previous_day) AS times
    FROM dated
)
SELECT name AS table_name, lookback_days, count(*) AS source_rows,
       count(*) FILTER (times = 0) AS skipped_rows, sum(times)::BIGINT AS copies
FROM copied
GROUP BY ALL
