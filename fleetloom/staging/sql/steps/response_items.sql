SELECT * EXCLUDE (doc, items),
       (generate_subscripts(items, 1) - 1)::INT AS item_no,
       unnest(items) AS item
FROM responses
