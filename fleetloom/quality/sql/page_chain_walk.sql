WITH RECURSIVE listed AS (
    SELECT *, count(*) OVER (PARTITION BY source, account_uid, pulled_at) AS listing_pages
    FROM responses
    WHERE source != 'variable_pages'
),
links AS (
    SELECT a.source, a.page_id, b.page_id AS next_id, a.listing_pages
    FROM listed a
    JOIN listed b
      ON a.source = b.source AND a.account_uid = b.account_uid AND a.pulled_at = b.pulled_at
     AND a.next_url = b.page_url
),
walks AS (
    SELECT source, page_id, 0 AS hops FROM listed WHERE page_no = 0
    UNION
    SELECT source, next_id, hops + 1
    FROM walks
    JOIN links USING (source, page_id)
    WHERE hops < listing_pages
)
SELECT source, page_id, hops,
       CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN next_url IS NULL THEN 'last'
            WHEN targets IS NULL THEN 'dangling'
            ELSE 'linked' END AS link_state
FROM listed
LEFT JOIN (SELECT source, page_id, min(hops) AS hops FROM walks GROUP BY ALL)
    USING (source, page_id)
LEFT JOIN (SELECT source, page_id, count(*) AS targets FROM links GROUP BY ALL)
    USING (source, page_id)
