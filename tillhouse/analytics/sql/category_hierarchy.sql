SELECT category_key,
       CASE WHEN parent IS NULL THEN 'rooted'
            WHEN list_contains(seen, parent) THEN 'cycle'
            ELSE 'orphan' END AS chain_state,
       if(parent IS NULL, above, NULL) AS root_key,
       if(parent IS NULL, len(seen) - 1, NULL)::INT AS depth,
       if(parent IS NULL, path, NULL) AS category_path
FROM category_walks
QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY category_key)
