SELECT table_name AS tablename,
       concat_ws('/', target_path, strftime(next_day, 'archive/%Y/%m/%d'), name) AS folder,
       next_day IS NOT NULL AS is_archived, row_count, min_watermark, max_watermark
FROM extract_sizes
