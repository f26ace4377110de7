SELECT account_uid, pulled_at, site_uid
FROM responses
WHERE source = 'variable_pages'
GROUP BY ALL
HAVING count(doc) = count(*)
