-- Rows per creation date against the previous calendar day.
WITH c AS (
    SELECT CAST(created_at AS DATE) AS creation_date, count(*) AS repos FROM repositories GROUP BY 1
)
SELECT a.creation_date, a.repos, coalesce(b.repos, 0) AS prev_repos,
       a.repos - coalesce(b.repos, 0) AS change,
       CASE WHEN coalesce(b.repos, 0) > 0 THEN (a.repos - b.repos) / b.repos END AS pct_change
FROM c a LEFT JOIN c b ON b.creation_date = a.creation_date - 1
