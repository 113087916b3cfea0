-- Per collection day: surviving rows, missing sizes, filled by owner or day, left.
WITH passed AS (
    SELECT *, owner.id AS user_id, owner.type AS user_type FROM repo_items
    WHERE archived = false AND disabled = false AND is_template = false
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_date, id ORDER BY seq) AS rn FROM passed
),
kept AS (
    SELECT * FROM ranked
    WHERE rn = 1 AND id IS NOT NULL AND created_at IS NOT NULL
      AND user_id IS NOT NULL AND user_type IS NOT NULL
),
o AS (
    SELECT *, coalesce(CAST(size AS DOUBLE), avg(size) OVER (PARTITION BY fetch_date, user_id)) AS size1
    FROM kept
),
d AS (
    SELECT *, coalesce(size1, avg(size1) OVER (PARTITION BY fetch_date)) AS size2 FROM o
)
SELECT fetch_date, count(*) AS kept,
       count(*) FILTER (WHERE size IS NULL) AS missing,
       count(*) FILTER (WHERE size IS NULL AND size1 IS NOT NULL) AS by_owner,
       count(*) FILTER (WHERE size1 IS NULL AND size2 IS NOT NULL) AS by_day,
       count(*) FILTER (WHERE size2 IS NULL) AS "left"
FROM d GROUP BY fetch_date
