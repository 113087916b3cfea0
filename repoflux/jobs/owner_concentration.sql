-- Share of each creation day's rows from its most active owner (ties: smallest id).
WITH o AS (
    SELECT CAST(created_at AS DATE) AS creation_date, user_id, count(*) AS n
    FROM repositories GROUP BY 1, 2
)
SELECT creation_date, CAST(sum(n) AS BIGINT) AS repos, arg_max(user_id, (n, -user_id)) AS top_user_id,
       max(n) AS top_rows, max(n) / sum(n) AS top_share
FROM o GROUP BY creation_date
