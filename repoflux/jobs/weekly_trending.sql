WITH counts AS (
  SELECT DISTINCT id, snapshot_date, stargazers_count AS stars FROM star_snapshots
), gains AS (
  SELECT a.snapshot_date, a.id, a.stars, a.stars - b.stars AS gain
  FROM counts a JOIN counts b ON a.id = b.id AND a.snapshot_date = b.snapshot_date + 7
  WHERE a.stars - b.stars IS NOT NULL
), top AS (
  SELECT * FROM gains
  QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY gain DESC, id) <= 10
), languages AS (
  SELECT id, language FROM repositories
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_date DESC, language DESC) = 1
)
SELECT snapshot_date, id, stars, gain, language FROM top LEFT JOIN languages USING (id)
