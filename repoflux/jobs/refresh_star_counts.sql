-- Stored rows with the count of the latest snapshot, where that was taken after them.
WITH latest AS (
    SELECT id, max(snapshot_date) AS day, arg_max(stargazers_count, snapshot_date) AS stars
    FROM star_snapshots WHERE stargazers_count IS NOT NULL GROUP BY id
)
SELECT r.id, name, description, created_at, updated_at, pushed_at, size,
       CASE WHEN day > fetch_date THEN stars ELSE stargazers_count END AS stargazers_count,
       CASE WHEN day > fetch_date THEN stars ELSE watchers_count END AS watchers_count,
       language, forks,
       CASE WHEN day > fetch_date THEN stars ELSE watchers END AS watchers,
       score, "user", user_type, user_id, fetch_date
FROM repositories r LEFT JOIN latest ON r.id = latest.id
