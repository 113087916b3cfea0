-- Days of 2025 with no landed page or no stored row.
WITH days AS (
    SELECT CAST(range AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY)
),
r AS (
    SELECT day,
           day NOT IN (SELECT fetch_date FROM search_pages) AS no_pages,
           day NOT IN (SELECT fetch_date FROM repositories) AS no_rows
    FROM days
)
SELECT * FROM r WHERE no_pages OR no_rows
