-- Exact interpolated star percentiles per language.
SELECT language, count(stargazers_count) AS n,
       quantile_cont(stargazers_count, 0.5) AS p50,
       quantile_cont(stargazers_count, 0.9) AS p90,
       quantile_cont(stargazers_count, 0.99) AS p99
FROM repositories GROUP BY language
