-- Raw rows per days between UTC creation day and collection day.
WITH r AS (
    SELECT fetch_date - CAST(CAST(created_at AS TIMESTAMPTZ) AS DATE) AS lateness_days, id
    FROM repo_items WHERE created_at IS NOT NULL AND created_at <> ''
)
SELECT CAST(lateness_days AS INTEGER) AS lateness_days, count(*) AS rows, count(DISTINCT id) AS ids,
       count(*) / sum(count(*)) OVER () AS share
FROM r GROUP BY 1
