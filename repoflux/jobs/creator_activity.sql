-- Per owner id: distinct repositories, span, languages and stars.
SELECT user_id, count(DISTINCT id) AS repos, min(created_at) AS first_created,
       max(created_at) AS last_created, count(DISTINCT language) AS languages,
       CAST(sum(stargazers_count) AS BIGINT) AS stars
FROM repositories GROUP BY user_id
