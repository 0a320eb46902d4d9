SELECT datasource AS data_source, table_name AS tablename, row_count AS numberofrowscopied,
       coalesce(watermark_column, '') AS watermarkcolumnname, run_day::TIMESTAMP AS loaddate
FROM extract_sizes
ORDER BY loaddate DESC, tablename
