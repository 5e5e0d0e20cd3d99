-- Monthly visits and installs per app, country and channel, with each channel's share.
WITH kept AS (
    SELECT DISTINCT * FROM channel_traffic
    WHERE date IS NOT NULL
      AND NOT coalesce(visits < 0, false) AND NOT coalesce(installs < 0, false)
),
per_channel AS (
    SELECT lower(trim(country)) AS country, app_id, CAST(date_trunc('month', date) AS DATE) AS month,
           coalesce(channel, 'unknown') AS channel,
           count(*) AS rows,
           coalesce(sum(visits), 0) AS visits,
           coalesce(sum(installs), 0) AS installs
    FROM kept
    GROUP BY 1, 2, 3, 4
)
SELECT country, app_id, month, channel, rows, CAST(visits AS BIGINT) AS visits, CAST(installs AS BIGINT) AS installs,
       CASE WHEN sum(visits) OVER w > 0 THEN visits / sum(visits) OVER w END AS visit_share,
       CASE WHEN sum(installs) OVER w > 0 THEN installs / sum(installs) OVER w END AS install_share
FROM per_channel
WINDOW w AS (PARTITION BY country, app_id, month)
