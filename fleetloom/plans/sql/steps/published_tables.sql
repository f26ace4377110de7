-- What each table holds after a refresh that has seen all landed rows.
WITH pulls AS (
    SELECT job_name, pulled_at, count(*) AS row_count FROM staged_records GROUP BY ALL
),
newest AS (
    SELECT * FROM pulls QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY job_name)
)
SELECT job_name, n.pulled_at, coalesce(n.row_count, r.row_count) AS row_count,
       coalesce(n.row_count, r.row_count) AS stored_rows
FROM refresh_warehouse r
LEFT JOIN newest n USING (job_name)
