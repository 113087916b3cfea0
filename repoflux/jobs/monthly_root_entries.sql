-- Repositories of a month that have an entry, over all of the month with a listed root.
WITH created AS (
    SELECT DISTINCT r.id, CAST(date_trunc('month', created_at) AS DATE) AS month, root_entries
    FROM repositories r JOIN repo_contents c ON r.id = c.id WHERE root_entries IS NOT NULL
),
totals AS (SELECT month, count(*) AS total FROM created GROUP BY month),
named AS (SELECT DISTINCT id, month, unnest(root_entries) AS entry FROM created)
SELECT month, entry, count(*) AS repos, count(*) / any_value(total) AS share
FROM named JOIN totals USING (month) WHERE entry IS NOT NULL GROUP BY month, entry
