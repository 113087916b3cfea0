-- Daily rows per owner type with the trailing seven-calendar-day sum.
WITH c AS (
    SELECT CAST(created_at AS DATE) AS creation_date, user_type, count(*) AS repos
    FROM repositories GROUP BY 1, 2
)
SELECT a.creation_date, a.user_type, a.repos, CAST(sum(b.repos) AS BIGINT) AS repos_7d
FROM c a JOIN c b ON a.user_type IS NOT DISTINCT FROM b.user_type
     AND b.creation_date BETWEEN a.creation_date - 6 AND a.creation_date
GROUP BY 1, 2, 3
