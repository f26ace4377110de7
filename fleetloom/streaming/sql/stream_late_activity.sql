SELECT pulled_at, category, count(*) FILTER (on_time) AS on_time_rows,
       count(*) FILTER (NOT on_time) AS late_rows,
       count(*) FILTER (activity_date IS NULL) AS undated_rows,
       min(activity_date) FILTER (NOT on_time) AS oldest_late_at
FROM parsed_activity
GROUP BY ALL
