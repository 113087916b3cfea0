-- The latest stored state of each repository beside its newest count, contents and owner.
WITH states AS (
    SELECT * FROM repositories
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fetch_date DESC, stargazers_count DESC NULLS LAST, forks DESC NULLS LAST,
        name NULLS FIRST, created_at NULLS FIRST, language NULLS FIRST, "user" NULLS FIRST,
        user_type NULLS FIRST, user_id NULLS FIRST) = 1
),
counts AS (
    SELECT id, fetch_date AS day, 0 AS is_snapshot, stargazers_count AS stars FROM repositories
    UNION ALL SELECT id, snapshot_date, 1, stargazers_count FROM star_snapshots
),
newest AS (
    SELECT id, day, stars FROM counts WHERE stars IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY day DESC, is_snapshot DESC, stars DESC) = 1
)
SELECT s.id, name, created_at, language, "user", user_type, user_id, stars, day AS stars_on,
       files, len(root_entries) AS entries, count(*) OVER (PARTITION BY user_id) AS owner_repos
FROM states s LEFT JOIN newest n ON s.id = n.id LEFT JOIN repo_contents c ON s.id = c.id
