-- Rows and distinct creators per Monday-based week and owner type.
SELECT CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE) AS week_start, user_type,
       count(*) AS repos, count(DISTINCT user_id) AS creators
FROM repositories GROUP BY 1, 2
