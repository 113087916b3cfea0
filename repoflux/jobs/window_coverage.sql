-- Seconds of each creation day inside at least one search window.
WITH q AS (SELECT DISTINCT fetch_date, query FROM search_pages),
w AS (
    SELECT fetch_date, query,
           greatest(epoch(CAST(regexp_extract(query, 'created:([^ .]+)\.\.([^ ]+)', 1) AS TIMESTAMPTZ)),
                    epoch(CAST(fetch_date AS TIMESTAMPTZ))) AS lo,
           least(epoch(CAST(regexp_extract(query, 'created:([^ .]+)\.\.([^ ]+)', 2) AS TIMESTAMPTZ)),
                 epoch(CAST(fetch_date AS TIMESTAMPTZ)) + 86399) AS hi
    FROM q
),
secs AS (
    SELECT DISTINCT fetch_date, unnest(range(CAST(lo AS BIGINT), CAST(hi AS BIGINT) + 1)) AS s
    FROM w WHERE lo <= hi
),
c AS (SELECT fetch_date, count(*) AS covered FROM secs GROUP BY fetch_date)
SELECT q.fetch_date, count(*) AS searches,
       CAST(coalesce(max(c.covered), 0) AS BIGINT) AS covered_seconds,
       coalesce(max(c.covered), 0) / 86400.0 AS coverage
FROM q LEFT JOIN c USING (fetch_date)
GROUP BY q.fetch_date
