-- Per day: searches, capped, cut short, and reported items never landed.
WITH d AS (
    SELECT DISTINCT * FROM search_pages
),
o AS (
    SELECT *,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM d
),
j AS (
    SELECT *,
           CASE WHEN is_obj THEN json_extract(body, '$.items') END AS items_json,
           CASE WHEN is_obj THEN json_exists(body, '$.items') ELSE false END AS has_items,
           CASE WHEN is_obj AND json_type(body, '$.total_count') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(body, '$.total_count') AS BIGINT) END AS total_count
    FROM o
),
k AS (
    SELECT *,
           CASE WHEN status IS NULL THEN 'lost'
                WHEN status = 422 THEN 'capped'
                WHEN status >= 400 THEN 'http_error'
                WHEN NOT has_items THEN 'invalid'
                WHEN json_type(items_json) = 'NULL'
                     OR (json_type(items_json) = 'ARRAY' AND json_array_length(items_json) = 0) THEN 'empty'
                ELSE 'ok' END AS outcome
    FROM j
),
a AS (
    SELECT *,
           CASE WHEN outcome = 'ok' THEN CAST(json_array_length(items_json) AS BIGINT) ELSE 0 END AS item_count,
           attempt = max(attempt) OVER (PARTITION BY query, page) AS is_final
    FROM k
),
f AS (
    SELECT *,
           outcome = 'ok' AND
           sum(CASE WHEN outcome = 'ok' THEN 1 ELSE 0 END)
               OVER (PARTITION BY query ORDER BY page ROWS UNBOUNDED PRECEDING) = page AS kept
    FROM a WHERE is_final
),
e AS (
    SELECT query, 1 + count(*) FILTER (WHERE kept) AS end_page FROM f GROUP BY query
)
, s AS (
    SELECT f.fetch_date, f.query,
           max(CASE WHEN f.page = 1 THEN f.total_count END) AS total_count,
           coalesce(sum(CASE WHEN f.kept THEN f.item_count END), 0) AS items_kept,
           coalesce(max(CASE WHEN f.page = e.end_page THEN f.outcome END), 'missing') AS end_outcome
    FROM f JOIN e USING (query)
    GROUP BY f.fetch_date, f.query
)
SELECT fetch_date, count(*) AS searches,
       count(*) FILTER (WHERE total_count > 1000) AS over_cap,
       count(*) FILTER (WHERE end_outcome NOT IN ('empty', 'capped')) AS cut_short,
       CAST(sum(greatest(0, total_count - items_kept)) FILTER (WHERE total_count IS NOT NULL) AS BIGINT) AS lost
FROM s
GROUP BY fetch_date
