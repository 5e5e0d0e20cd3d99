-- Distinct apps and rows per store, country and day (exact counts).
SELECT store, country, date, count(DISTINCT app_id) AS apps, count(*) AS rows
FROM chart_positions WHERE date IS NOT NULL
GROUP BY store, country, date
