SELECT month, user_type, language, count(DISTINCT id) AS repos, count(DISTINCT user_id) AS creators
FROM (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month FROM repositories)
GROUP BY CUBE (month, user_type, language)
HAVING count(*) > 0
