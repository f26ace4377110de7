WITH arrays AS (SELECT product, try(json_extract(body, '$[*]')) AS items FROM lifecycle_feeds)
SELECT product, (generate_subscripts(items, 1) - 1)::INT AS item_no, unnest(items) AS item
FROM arrays
