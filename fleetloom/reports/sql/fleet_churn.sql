WITH pulls AS (
    SELECT account_uid, pulled_at, list(DISTINCT uid) AS uids FROM device_snapshots GROUP BY ALL
),
compared AS (
    SELECT *,
           coalesce(lag(uids) OVER in_order, []) AS previous,
           coalesce(flatten(
               list(uids) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           ), []) AS earlier
    FROM pulls
    WINDOW in_order AS (PARTITION BY account_uid ORDER BY pulled_at)
)
SELECT account_uid, pulled_at, len(uids) AS devices,
       len(uids) - len(list_intersect(uids, earlier)) AS added,
       len(list_intersect(uids, earlier)) - len(list_intersect(uids, previous)) AS returned,
       len(previous) - len(list_intersect(uids, previous)) AS removed
FROM compared
