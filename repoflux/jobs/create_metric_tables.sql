-- Row counts of the three metric tables computed from the stored table.
SELECT 'daily_repo_metrics' AS table_name,
       (SELECT count(*) FROM (SELECT 1 FROM repositories GROUP BY CAST(created_at AS DATE), user_type)) AS row_count
UNION ALL
SELECT 'language_summary', (SELECT count(*) FROM (SELECT 1 FROM repositories GROUP BY language))
UNION ALL
SELECT 'top_creators',
       (SELECT least(100, count(*)) FROM (SELECT 1 FROM repositories GROUP BY "user", user_type))
