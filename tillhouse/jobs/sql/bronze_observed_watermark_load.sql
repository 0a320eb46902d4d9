WITH RECURSIVE marks AS (
    SELECT table_name, batch_date, (fields ->> watermark_column)::DATE AS mark, count(*) AS n
    FROM store_rows JOIN loaded_entries USING (name)
    WHERE NOT is_full
    GROUP BY ALL
), runs(tablename, run_date, watermark_before, rows_copied, watermark_after) AS (
    SELECT table_name, DATE '1900-01-01', NULL::DATE, 0::BIGINT, DATE '1900-01-01'
    FROM loaded_entries
    WHERE NOT is_full
    UNION ALL
    SELECT r.tablename, d.run_day, r.watermark_after, coalesce(sum(m.n), 0)::BIGINT,
           coalesce(max(m.mark), r.watermark_after)
    FROM runs r
    JOIN run_days d ON d.previous_day = r.run_date
    LEFT JOIN marks m
      ON m.table_name = r.tablename AND m.batch_date <= d.run_day AND m.mark >= r.watermark_after
    GROUP BY r.tablename, d.run_day, r.watermark_after
)
SELECT * FROM runs WHERE watermark_before IS NOT NULL
