-- The active configuration entries that can be loaded.
SELECT * EXCLUDE (mentions), coalesce(load_type = 'Full', false) AS is_full
FROM (
    SELECT *, count(*) OVER (PARTITION BY name) AS mentions
    FROM (
        SELECT DISTINCT *, string_split(table_name, '.')[-1] AS name
        FROM load_config
        WHERE is_active = '1'
    )
) e
WHERE mentions = 1 AND trim(datasource, ' ') <> '' AND trim(target_path, ' ') <> ''
  AND name[:2] IN ('a_', 'b_')
  AND EXISTS (
      SELECT 1
      FROM information_schema.columns c
      WHERE c.table_name = e.name
        AND (e.load_type = 'Full' OR c.column_name = e.watermark_column AND c.data_type = 'DATE')
  )
