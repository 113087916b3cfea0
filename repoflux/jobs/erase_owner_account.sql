-- Records of account 83104552 in each table, and the records of others.
WITH pages AS (
    SELECT 'search_pages' AS table_name, body FROM search_pages
    UNION ALL SELECT 'closing_pages', body FROM closing_pages
),
items AS (
    SELECT table_name, unnest(json_extract(body, '$.items[*]')) AS item
    FROM (SELECT table_name, CASE WHEN json_valid(body) THEN body END AS body FROM pages)
),
records AS (
    SELECT table_name, item ->> '$.owner.login' AS login, CAST(item ->> '$.owner.id' AS BIGINT) AS owner_id
    FROM items WHERE json_type(item) = 'OBJECT'
    UNION ALL SELECT 'repo_items', owner.login, owner.id FROM repo_items
    UNION ALL SELECT 'repositories', "user", user_id FROM repositories
),
logins AS (SELECT DISTINCT lower(login) AS login FROM records WHERE owner_id = 83104552 AND login IS NOT NULL),
marked AS (
    SELECT table_name,
           coalesce(owner_id = 83104552, false)
               OR (owner_id IS NULL AND coalesce(lower(login) IN (SELECT login FROM logins), false)) AS gone
    FROM records
)
SELECT table_name, count(*) FILTER (WHERE gone) AS erased, count(*) FILTER (WHERE NOT gone) AS kept
FROM marked GROUP BY table_name
