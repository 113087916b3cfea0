-- Per collection day and in total: raw, removed by flags, duplicates, null keys, final.
WITH t AS (
    SELECT *, coalesce(archived = false AND disabled = false AND is_template = false, false) AS ok
    FROM repo_items
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_date, id ORDER BY seq) AS rn
    FROM t WHERE ok
),
tagged AS (
    SELECT fetch_date, seq, id, 'flag' AS reason FROM t WHERE NOT ok
    UNION ALL
    SELECT fetch_date, seq, id,
           CASE WHEN rn > 1 THEN 'duplicate'
                WHEN id IS NULL OR created_at IS NULL OR owner.id IS NULL OR owner.type IS NULL
                THEN 'null_key' END
    FROM r
)
SELECT fetch_date, count(*) AS raw,
       count(*) FILTER (WHERE reason = 'flag') AS removed_flags,
       count(*) FILTER (WHERE reason = 'duplicate') AS duplicates,
       count(*) FILTER (WHERE reason = 'null_key') AS null_keys,
       count(*) FILTER (WHERE reason IS NULL) AS final
FROM tagged GROUP BY ROLLUP (fetch_date)
