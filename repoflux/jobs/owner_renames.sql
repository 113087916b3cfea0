-- Owner ids seen under at least two logins, in stored rows or raw records.
WITH p AS (
    SELECT DISTINCT user_id, login FROM (
        SELECT user_id, "user" AS login FROM repositories
        UNION ALL
        SELECT owner.id, owner.login FROM repo_items
    ) WHERE user_id IS NOT NULL AND login IS NOT NULL
)
SELECT user_id, count(*) AS logins, list_sort(list(login)) AS login_list,
       count(DISTINCT lower(login)) = 1 AS case_only
FROM p GROUP BY user_id HAVING count(*) >= 2
