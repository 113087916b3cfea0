-- Timestamp texts that are neither NULL, '' nor an ISO-8601 instant with an offset.
WITH l AS (
    SELECT seq, fetch_date, 'created_at' AS column_name, created_at AS value FROM repo_items
    UNION ALL SELECT seq, fetch_date, 'updated_at', updated_at FROM repo_items
    UNION ALL SELECT seq, fetch_date, 'pushed_at', pushed_at FROM repo_items
)
SELECT DISTINCT seq, fetch_date, column_name, value FROM l
WHERE value IS NOT NULL AND value <> ''
  AND NOT (regexp_full_match(value, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
           AND try_cast(value AS TIMESTAMPTZ) IS NOT NULL)
