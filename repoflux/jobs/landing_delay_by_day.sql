-- Per creation day: searches, first and last landing, whole days of delay.
SELECT fetch_date, count(DISTINCT query) AS searches,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       CAST(floor((epoch(max(landed_at)) - epoch(CAST(fetch_date + 1 AS TIMESTAMPTZ))) / 86400) AS BIGINT) AS max_delay_days
FROM search_pages
GROUP BY fetch_date
