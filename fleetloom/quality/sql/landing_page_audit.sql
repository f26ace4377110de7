WITH counted AS (
    SELECT source, page_id, account_uid, pulled_at, http_status, doc,
           if(json_type(doc, '/' || array_name) = 'ARRAY', len(items), NULL) AS elements
    FROM responses
    UNION ALL
    SELECT 'account_pages', page_id, account_uid, pulled_at, http_status, $object(body), 1
    FROM account_pages
)
SELECT source, page_id, account_uid, pulled_at,
       CASE WHEN http_status != 200 THEN 'http_error'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN elements IS NULL THEN 'no_array'
            WHEN elements = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       if(verdict IN ('http_error', 'bad_json'), NULL, coalesce(elements, 0)) AS item_count
FROM counted
