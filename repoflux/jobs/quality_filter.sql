-- Bulk records meeting the quality bar (a NULL in a tested field drops the row).
SELECT fetch_date, seq, id FROM repo_items
WHERE private = false AND archived = false AND size >= 500 AND stargazers_count >= 1
  AND forks >= 1 AND has_readme = true AND license IS NOT NULL
