WITH newest AS (
    SELECT DISTINCT ON (uid) account_uid, udf FROM device_snapshots ORDER BY uid, pulled_at DESC
),
fields AS (
    UNPIVOT (
        SELECT account_uid, count(*) OVER (PARTITION BY account_uid) AS fleet, udf.* FROM newest
    )
    ON COLUMNS('^udf') INTO NAME field VALUE content
),
counts AS (
    SELECT account_uid, fleet, field[4:]::INT AS field_no, content, count(*) AS n
    FROM fields
    WHERE content NOT IN ('', 'null')
    GROUP BY ALL
)
SELECT account_uid, field_no, sum(n)::BIGINT AS devices, sum(n) / max(fleet) AS fill_share,
       count(*) AS distinct_values, first(content ORDER BY n DESC, content) AS top_value,
       max(n) AS top_devices
FROM counts
GROUP BY ALL
