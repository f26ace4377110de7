WITH RECURSIVE traits AS (
    SELECT uid, 'host' AS kind, site_uid AS scope, upper(trim(hostname, ' ')) AS trait
    FROM device_snapshots
    UNION
    SELECT uid, 'serial', account_uid, upper(trim(udf.udf1, ' ')) FROM device_snapshots
),
links AS (
    SELECT DISTINCT a.uid, b.uid AS other
    FROM traits a
    JOIN traits b USING (kind, scope, trait)
    WHERE trait NOT IN ('', 'NULL')
),
reach AS (
    SELECT DISTINCT uid, uid AS member FROM device_snapshots
    UNION
    SELECT reach.uid, links.other FROM reach JOIN links ON links.uid = reach.member
),
sightings AS (SELECT uid AS member, max(last_seen) AS seen FROM archived_devices GROUP BY uid)
SELECT uid, min(member) AS group_uid, count(*) AS group_size,
       first(member ORDER BY seen DESC NULLS LAST, member) AS current_uid
FROM reach
JOIN sightings USING (member)
GROUP BY uid
