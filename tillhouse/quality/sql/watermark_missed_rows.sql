SELECT name AS table_name, batch_date, count(*) AS arrived_rows,
       count(*) FILTER (is_skipped) AS skipped_rows, count(*) FILTER (is_lost) AS lost_rows
FROM (
    SELECT *, bool_and(is_skipped) OVER (PARTITION BY name, content) AS is_lost
    FROM (
        SELECT name, batch_date, json_merge_patch(fields, '{"batch_date": 0}') AS content,
               coalesce(fields ->> 'modified_date', fields ->> 'update_dt',
                        fields ->> 'insert_date', fields ->> 'create_dt')::DATE
                   < previous_day AS is_skipped
        FROM store_rows JOIN run_days ON batch_date = run_day
    )
)
GROUP BY ALL
