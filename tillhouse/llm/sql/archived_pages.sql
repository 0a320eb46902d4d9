WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS html, sha1(coalesce(html, '')) AS digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original_id
    FROM pages
)
SELECT page_id,
       strlen(html) AS payload_bytes,
       -- Five hexadecimal digits make four of base 32.
       array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + ((('0x' || substr(digest, i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) & 31)
       ]), '') AS payload_digest,
       CASE WHEN page_id = original_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original_id, page_id) AS refers_to
FROM payloads
