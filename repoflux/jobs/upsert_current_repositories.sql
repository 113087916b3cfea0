-- One current row per id over stored rows and clean bulk rows.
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
),
cleaned AS (
SELECT id, name, description,
       CAST(nullif(created_at, '') AS TIMESTAMPTZ) AS created_at,
       CAST(nullif(updated_at, '') AS TIMESTAMPTZ) AS updated_at,
       CAST(nullif(pushed_at, '') AS TIMESTAMPTZ) AS pushed_at,
       size2 AS size, stargazers_count, watchers_count,
       coalesce(language, 'Unknown') AS language,
       forks, watchers, score, "user", user_type, user_id, fetch_date
FROM day_filled
),
cand AS (
    SELECT *, 'stored' AS source FROM repositories
    UNION ALL
    SELECT *, 'bulk' AS source FROM cleaned
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetch_date DESC, source = 'bulk' DESC,
                                 stargazers_count DESC NULLS LAST, forks DESC NULLS LAST,
                                 user_id ASC NULLS FIRST, name ASC NULLS FIRST, watchers ASC NULLS FIRST,
                                 watchers_count ASC NULLS FIRST, size ASC NULLS FIRST, score ASC NULLS FIRST,
                                 language ASC NULLS FIRST, description ASC NULLS FIRST,
                                 created_at ASC NULLS FIRST, updated_at ASC NULLS FIRST,
                                 pushed_at ASC NULLS FIRST, "user" ASC NULLS FIRST,
                                 user_type ASC NULLS FIRST) AS rn
    FROM cand
)
SELECT id, name, description, created_at, updated_at, pushed_at, size, stargazers_count,
       watchers_count, language, forks, watchers, score, "user", user_type, user_id, fetch_date, source
FROM r WHERE rn = 1
