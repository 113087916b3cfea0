-- Ids stored under at least two collection days.
SELECT id, count(DISTINCT fetch_date) AS days, count(*) AS stored_rows,
       min(fetch_date) AS first_day, max(fetch_date) AS last_day
FROM repositories GROUP BY id HAVING count(DISTINCT fetch_date) >= 2
