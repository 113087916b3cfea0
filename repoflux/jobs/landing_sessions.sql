-- Landing runs separated by idle gaps of more than 30 minutes.
WITH d AS (SELECT DISTINCT fetch_date, query, page, attempt, landed_at FROM search_pages),
g AS (
    SELECT *, lag(landed_at) OVER (ORDER BY landed_at) AS prev FROM d
),
s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR landed_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (ORDER BY landed_at RANGE UNBOUNDED PRECEDING) AS sid
    FROM g
)
SELECT min(landed_at) AS session_start, max(landed_at) AS session_end,
       count(*) AS attempts, count(DISTINCT query) AS searches, count(DISTINCT fetch_date) AS days
FROM s GROUP BY sid
