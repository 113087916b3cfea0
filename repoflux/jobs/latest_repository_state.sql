-- One row per id: latest collection day, then most stars, then most forks.
WITH r AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS times_stored,
           row_number() OVER (PARTITION BY id ORDER BY fetch_date DESC,
                              stargazers_count DESC NULLS LAST, forks DESC NULLS LAST,
                              user_id ASC NULLS FIRST, language ASC NULLS FIRST) AS rn
    FROM repositories
)
SELECT id, fetch_date, times_stored, stargazers_count, forks, user_id, language
FROM r WHERE rn = 1
