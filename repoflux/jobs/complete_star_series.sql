-- Every Monday between a repository's first and last known day, looked up or interpolated.
WITH known AS (
    SELECT DISTINCT id, snapshot_date AS day, stargazers_count AS stars
    FROM star_snapshots WHERE stargazers_count IS NOT NULL
),
days AS (
    SELECT id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS week
    FROM known GROUP BY id
),
around AS (
    SELECT w.id, week, b.day AS day0, b.stars AS stars0, a.day AS day1, a.stars AS stars1
    FROM (SELECT * FROM days WHERE isodow(week) = 1) w
    ASOF JOIN known b ON w.id = b.id AND w.week >= b.day
    ASOF JOIN known a ON w.id = a.id AND w.week <= a.day
)
SELECT id, week,
       CASE WHEN day0 = week THEN CAST(stars0 AS DOUBLE)
            ELSE stars0 + (stars1 - stars0) * (week - day0) / CAST(day1 - day0 AS DOUBLE) END AS stars,
       day0 < week AS filled
FROM around
