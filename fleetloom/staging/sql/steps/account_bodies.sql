SELECT page_id, pulled_at, account_uid, $object(body) AS doc
FROM account_pages
WHERE http_status = 200 AND doc IS NOT NULL
