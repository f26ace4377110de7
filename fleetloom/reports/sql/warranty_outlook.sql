SELECT account_uid, client,
       CASE WHEN expires IS NULL THEN 'unknown'
            WHEN expires < DATE '2025-07-01' THEN 'expired'
            WHEN expires <= DATE '2025-07-01' + 90 THEN 'within_90_days'
            WHEN expires <= DATE '2025-07-01' + 365 THEN 'within_365_days'
            ELSE 'later' END AS band,
       count(*) AS assets, count(*) FILTER (renewal_available) AS renewable,
       sum(cost)::DECIMAL(28, 2) AS total_cost, min(expires) AS earliest_expiry
FROM (SELECT DISTINCT * EXCLUDE (export_id, pulled_at) FROM stage_hardware_assets)
GROUP BY 1, 2, 3
