WITH pulls AS (
    SELECT *, least(lead(pulled_at) OVER (PARTITION BY account_uid ORDER BY pulled_at),
                    TIMESTAMPTZ '2025-07-01 00:00:00+00') AS until
    FROM (SELECT DISTINCT account_uid, pulled_at FROM device_snapshots)
),
watched AS (
    SELECT uid, site_uid, first_day::DATE AS month,
           greatest(epoch_us(pulled_at) // 1000, epoch_ms(first_day)) AS starts,
           least(epoch_us(until) // 1000, epoch_ms(first_day + INTERVAL 1 MONTH)) AS ends
    FROM archived_devices JOIN pulls USING (account_uid, pulled_at),
         generate_series(date_trunc('month', $utc(pulled_at)), $utc(until), INTERVAL 1 MONTH)
             AS months(first_day)
    WHERE deleted IS NOT TRUE AND starts < ends
),
outages AS (
    SELECT device_uid, epoch_ms(raised_at) AS raised,
           if(resolved, epoch_ms(resolved_at), 9999999999999) AS cleared,
           greatest(raised, max(cleared) OVER (
               PARTITION BY device_uid ORDER BY raised
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS new_from
    FROM newest_alerts
    WHERE alert_class = 'online_offline_status_ctx' AND raised < cleared
),
totals AS (
    SELECT site_uid, month, count(DISTINCT uid) AS devices, sum(ends - starts)::BIGINT AS watched_ms,
           coalesce(sum((
               SELECT sum(greatest(least(cleared, ends) - greatest(new_from, starts), 0))
               FROM outages WHERE device_uid = uid
           )), 0)::BIGINT AS down_ms
    FROM watched
    GROUP BY site_uid, month
)
SELECT *, 1 - down_ms / watched_ms AS availability FROM totals
