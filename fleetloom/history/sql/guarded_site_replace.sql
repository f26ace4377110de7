WITH sites AS (
    SELECT p.account_uid, s.uid AS site_uid, s.pulled_at, name, number_of_devices, page_id, item_no
    FROM stage_sites s
    JOIN site_pages p USING (page_id)
    WHERE s.uid IS NOT NULL
),
listed AS (
    SELECT *,
           max(page_no) OVER (PARTITION BY account_uid, pulled_at) AS last_page,
           max(pulled_at) OVER (PARTITION BY account_uid) > pulled_at AS is_stale
    FROM responses
    WHERE source = 'site_pages'
),
published AS (
    SELECT account_uid, pulled_at, is_stale
    FROM listed
    SEMI JOIN sites USING (account_uid, pulled_at)
    GROUP BY account_uid, pulled_at, is_stale
    HAVING count(doc) = count(*)
       AND list_sort(list(DISTINCT page_no)) = range(max(page_no) + 1)
       AND count(next_url) FILTER (page_no = last_page) = 0
    QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY account_uid)
)
SELECT account_uid, site_uid, pulled_at, name, number_of_devices, is_stale
FROM sites
JOIN published USING (account_uid, pulled_at)
QUALIFY row_number() OVER (PARTITION BY account_uid, site_uid ORDER BY page_id, item_no) = 1
