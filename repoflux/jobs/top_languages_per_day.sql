-- The three most common languages of each creation date (ties: by language).
WITH c AS (
    SELECT CAST(created_at AS DATE) AS creation_date, language, count(*) AS repos
    FROM repositories GROUP BY 1, 2
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY creation_date
                                 ORDER BY repos DESC, language ASC NULLS LAST) AS rn
    FROM c
)
SELECT creation_date, language, repos FROM r WHERE rn <= 3
