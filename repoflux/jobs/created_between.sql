-- Bulk records created on UTC days 2025-03-01 to 2025-03-31.
SELECT fetch_date, seq, id FROM repo_items
WHERE created_at IS NOT NULL AND created_at <> ''
  AND CAST(created_at AS TIMESTAMPTZ) >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
  AND CAST(created_at AS TIMESTAMPTZ) < TIMESTAMPTZ '2025-04-01 00:00:00+00'
