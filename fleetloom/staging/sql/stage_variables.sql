WITH owners AS (
    SELECT 'site' AS scope, uid AS asked_for, pulled_at, uid, name
    FROM stage_sites
    QUALIFY row_number() OVER (PARTITION BY uid, pulled_at ORDER BY page_id, item_no) = 1
    UNION ALL
    SELECT 'account', account_uid, pulled_at, $text(doc, '/uid'), $text(doc, '/name')
    FROM account_bodies
    QUALIFY row_number() OVER (PARTITION BY account_uid, pulled_at ORDER BY page_id) = 1
)
SELECT page_id, item_no, v.pulled_at, scope, id, v.name, value, masked,
       coalesce(o.uid, '[ACCOUNT]') AS site_uid, coalesce(o.name, '[ACCOUNT]') AS site_name
FROM listed_variables v
JOIN owners o
  ON o.pulled_at = v.pulled_at
 AND o.scope = if(v.site_uid IS NULL, 'account', 'site')
 AND o.asked_for = coalesce(v.site_uid, v.account_uid)
