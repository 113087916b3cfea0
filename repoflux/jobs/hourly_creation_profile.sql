-- Rows per ISO weekday, UTC hour and owner type.
SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
       user_type, count(*) AS repos
FROM repositories GROUP BY 1, 2, 3
