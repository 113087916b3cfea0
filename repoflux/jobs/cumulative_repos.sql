-- Running total of rows through each creation date, per owner type.
WITH c AS (
    SELECT CAST(created_at AS DATE) AS creation_date, user_type, count(*) AS repos
    FROM repositories GROUP BY 1, 2
)
SELECT creation_date, user_type, repos,
       CAST(sum(repos) OVER (PARTITION BY user_type ORDER BY creation_date) AS BIGINT) AS cumulative
FROM c
