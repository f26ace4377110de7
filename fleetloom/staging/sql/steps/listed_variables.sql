SELECT v.account_uid, v.pulled_at, v.site_uid, page_no, page_id, item_no,
       $integer(item, '/id') AS id,
       $text(item, '/name') AS name,
       $text(item, '/value') AS value,
       $flag(item, '/masked') AS masked
FROM response_items v
JOIN whole_variable_listings l
  ON v.account_uid = l.account_uid AND v.pulled_at = l.pulled_at
 AND v.site_uid IS NOT DISTINCT FROM l.site_uid
WHERE source = 'variable_pages'
