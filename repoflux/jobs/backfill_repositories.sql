-- Landed pages to the stored table: kept items cleaned per fetch_date in page order.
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
),
lst AS (
    SELECT fetch_date, query, page, json_transform(items_json, '[{"id":"BIGINT","name":"VARCHAR","description":"VARCHAR","created_at":"VARCHAR","updated_at":"VARCHAR","pushed_at":"VARCHAR","size":"BIGINT","stargazers_count":"BIGINT","watchers_count":"BIGINT","forks":"BIGINT","watchers":"BIGINT","score":"DOUBLE","language":"VARCHAR","archived":"BOOLEAN","disabled":"BOOLEAN","is_template":"BOOLEAN","private":"BOOLEAN","has_readme":"BOOLEAN","owner":{"login":"VARCHAR","id":"BIGINT","type":"VARCHAR"},"license":{"key":"VARCHAR"}}]') AS l
    FROM f WHERE kept
),
li AS (
    SELECT fetch_date, query, page,
           CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS position, unnest(l) AS it
    FROM lst
),
items AS (
    SELECT fetch_date, query, page, position, it.*
    FROM li
),
passed AS (
    SELECT *, owner.login AS "user", owner.type AS user_type, owner.id AS user_id
    FROM items
    WHERE archived = false AND disabled = false AND is_template = false
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_date, id ORDER BY query, page, position) AS rn
    FROM passed
),
kept AS (
    SELECT * FROM ranked
    WHERE rn = 1 AND id IS NOT NULL AND created_at IS NOT NULL
      AND user_id IS NOT NULL AND user_type IS NOT NULL
),
owner_filled AS (
    SELECT *, coalesce(CAST(size AS DOUBLE),
                       avg(size) OVER (PARTITION BY fetch_date, user_id)) AS size1
    FROM kept
),
day_filled AS (
    SELECT *, coalesce(size1, avg(size1) OVER (PARTITION BY fetch_date)) AS size2
    FROM owner_filled
),
backfilled AS (
    SELECT id, name, description,
           CAST(nullif(created_at, '') AS TIMESTAMPTZ) AS created_at,
           CAST(nullif(updated_at, '') AS TIMESTAMPTZ) AS updated_at,
           CAST(nullif(pushed_at, '') AS TIMESTAMPTZ) AS pushed_at,
           size2 AS size, stargazers_count, watchers_count,
           coalesce(language, 'Unknown') AS language,
           forks, watchers, score, "user", user_type, user_id, fetch_date
    FROM day_filled
)
SELECT * FROM backfilled
