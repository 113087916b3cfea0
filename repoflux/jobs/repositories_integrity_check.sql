-- Counts of the seven kinds of violation of a clean load.
SELECT 'null_key' AS check_name,
       count(*) FILTER (WHERE id IS NULL OR created_at IS NULL OR user_id IS NULL OR user_type IS NULL) AS violations
FROM repositories
UNION ALL SELECT 'null_language', count(*) FILTER (WHERE language IS NULL) FROM repositories
UNION ALL SELECT 'repeated_day_id', coalesce(sum(n - 1), 0)
    FROM (SELECT count(*) AS n FROM repositories GROUP BY fetch_date, id)
UNION ALL SELECT 'id_on_many_days', count(*)
    FROM (SELECT id FROM repositories WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT fetch_date) > 1)
UNION ALL SELECT 'created_after_fetch', count(*) FILTER (WHERE CAST(created_at AS DATE) > fetch_date) FROM repositories
UNION ALL SELECT 'negative_count', count(*) FILTER (WHERE size < 0 OR stargazers_count < 0 OR forks < 0) FROM repositories
UNION ALL SELECT 'null_size', count(*) FILTER (WHERE size IS NULL) FROM repositories
