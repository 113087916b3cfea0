-- Each language's share of each UTC month's rows.
WITH c AS (
    SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month, language, count(*) AS repos
    FROM repositories GROUP BY 1, 2
)
SELECT month, language, repos, repos / sum(repos) OVER (PARTITION BY month) AS share FROM c
