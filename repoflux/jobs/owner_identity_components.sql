-- Clusters of (owner id, login) pairs linked through a shared id or login.
WITH RECURSIVE p AS (
    SELECT DISTINCT user_id, login FROM (
        SELECT user_id, "user" AS login FROM repositories
        UNION ALL
        SELECT owner.id, owner.login FROM repo_items
    ) WHERE user_id IS NOT NULL AND login IS NOT NULL
),
e AS (
    SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM p a JOIN p b ON a.login = b.login
),
reach(u, v) AS (
    SELECT u, v FROM e
    UNION
    SELECT reach.u, e.v FROM reach JOIN e ON reach.v = e.u
),
c AS (SELECT u AS user_id, min(v) AS cluster, count(DISTINCT v) AS cluster_size FROM reach GROUP BY u)
SELECT p.user_id, p.login, c.cluster, c.cluster_size FROM p JOIN c USING (user_id)
