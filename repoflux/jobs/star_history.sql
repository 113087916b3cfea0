-- Stars per (id, collection day) and the change since the previous day.
WITH d AS (
    SELECT id, fetch_date, max(stargazers_count) AS stars FROM repositories GROUP BY 1, 2
)
SELECT id, fetch_date, stars,
       lag(fetch_date) OVER (PARTITION BY id ORDER BY fetch_date) AS prev_day,
       stars - lag(stars) OVER (PARTITION BY id ORDER BY fetch_date) AS change
FROM d
