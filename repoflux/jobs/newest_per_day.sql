-- The 1,000 newest records of each UTC creation day.
WITH d AS (
    SELECT seq, id, CAST(created_at AS TIMESTAMPTZ) AS ts FROM repo_items
    WHERE created_at IS NOT NULL AND created_at <> ''
),
r AS (
    SELECT CAST(ts AS DATE) AS creation_date,
           CAST(row_number() OVER (PARTITION BY CAST(ts AS DATE) ORDER BY ts DESC, seq ASC) AS INTEGER) AS rank,
           seq, id, ts AS created_at
    FROM d
)
SELECT * FROM r WHERE rank <= 1000
