-- Clean raw bulk records one collection day at a time (steps 1 to 6).
WITH passed AS (
    SELECT *, owner.login AS "user", owner.type AS user_type, owner.id AS user_id
    FROM repo_items
    WHERE archived = false AND disabled = false AND is_template = false
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_date, id ORDER BY seq) AS rn
    FROM passed
),
kept AS (
    SELECT * FROM ranked
    WHERE rn = 1 AND id IS NOT NULL AND created_at IS NOT NULL
      AND user_id IS NOT NULL AND user_type IS NOT NULL
),
owner_filled AS (
    SELECT *, coalesce(CAST(size AS DOUBLE),
                       avg(size) OVER (PARTITION BY fetch_date, user_id)) AS size1
    FROM kept
),
day_filled AS (
    SELECT *, coalesce(size1, avg(size1) OVER (PARTITION BY fetch_date)) AS size2
    FROM owner_filled
)
SELECT id, name, description,
       CAST(nullif(created_at, '') AS TIMESTAMPTZ) AS created_at,
       CAST(nullif(updated_at, '') AS TIMESTAMPTZ) AS updated_at,
       CAST(nullif(pushed_at, '') AS TIMESTAMPTZ) AS pushed_at,
       size2 AS size, stargazers_count, watchers_count,
       coalesce(language, 'Unknown') AS language,
       forks, watchers, score, "user", user_type, user_id, fetch_date
FROM day_filled
