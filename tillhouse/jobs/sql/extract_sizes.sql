-- What each run copies for each entry, when the watermark is the previous run day.
SELECT e.*, d.run_day, d.next_day, count(r.name) AS row_count,
       min(r.watermark) AS min_watermark, max(r.watermark) AS max_watermark
FROM loaded_entries e
JOIN run_days d ON true
LEFT JOIN (
    SELECT name, batch_date, if(is_full, NULL, fields ->> watermark_column)::DATE AS watermark
    FROM store_rows JOIN loaded_entries USING (name)
) r ON r.name = e.name
   AND coalesce(r.batch_date, d.run_day) <= d.run_day
   AND (e.is_full OR r.watermark >= d.previous_day)
GROUP BY ALL
