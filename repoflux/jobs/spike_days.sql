-- Creation days above their weekday's median by more than 3 MADs.
WITH d AS (
    SELECT CAST(created_at AS DATE) AS creation_date, count(*) AS repos
    FROM repositories GROUP BY 1
),
m AS (
    SELECT isodow(creation_date) AS dow, median(repos) AS med FROM d GROUP BY 1
),
a AS (
    SELECT d.*, m.med FROM d JOIN m ON isodow(d.creation_date) = m.dow
),
mad AS (
    SELECT isodow(creation_date) AS dow, median(abs(repos - med)) AS mad FROM a GROUP BY 1
)
SELECT a.creation_date, a.repos, CAST(a.med AS DOUBLE) AS weekday_median,
       CAST(mad.mad AS DOUBLE) AS weekday_mad
FROM a JOIN mad ON isodow(a.creation_date) = mad.dow
WHERE a.repos > a.med + 3 * mad.mad AND mad.mad > 0
