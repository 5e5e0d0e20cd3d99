-- Per-app daily traffic totals per country.
SELECT app_id, country, date, count(*) AS rows, sum(visits) AS visits, sum(installs) AS installs,
       max(loaded_at) AS last_loaded_at
FROM channel_traffic GROUP BY app_id, country, date
