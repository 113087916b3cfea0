-- Per collection day: bulk records, records meeting the quality bar, and the share.
SELECT fetch_date, count(*) AS records,
       count(*) FILTER (WHERE private = false AND archived = false AND size >= 500
                        AND stargazers_count >= 1 AND forks >= 1 AND has_readme = true
                        AND license IS NOT NULL) AS passing,
       count(*) FILTER (WHERE private = false AND archived = false AND size >= 500
                        AND stargazers_count >= 1 AND forks >= 1 AND has_readme = true
                        AND license IS NOT NULL) / count(*) AS pass_rate
FROM repo_items GROUP BY fetch_date
