WITH offers AS (
    SELECT s.account_uid, s.pulled_at, s.site_uid, name, value, masked, page_no, page_id, item_no,
           v.site_uid IS NOT NULL AS own
    FROM whole_variable_listings s
    JOIN listed_variables v
      ON v.account_uid = s.account_uid AND v.pulled_at = s.pulled_at
     AND coalesce(v.site_uid, s.site_uid) = s.site_uid
    WHERE name IS NOT NULL
)
SELECT account_uid, pulled_at, site_uid, name, value, masked,
       CASE WHEN NOT own THEN 'account'
            WHEN bool_and(own) OVER same_name THEN 'site'
            ELSE 'override' END AS origin
FROM offers
WINDOW same_name AS (PARTITION BY account_uid, pulled_at, site_uid, name)
QUALIFY 1 = row_number() OVER (
    same_name ORDER BY own DESC, page_no DESC, page_id DESC, item_no DESC
)
