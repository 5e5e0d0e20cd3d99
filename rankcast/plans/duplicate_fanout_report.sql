-- App-days of the market with several chart rows, and their joined pairs.
WITH c AS (
    SELECT app_id, date, count(*) AS chart_rows,
           count(DISTINCT (position, score, category)) AS distinct_keys
    FROM chart_positions
    WHERE store = 'google' AND country = 'br' AND date IS NOT NULL
    GROUP BY app_id, date
    HAVING count(*) >= 2
),
t AS (
    SELECT app_id, date, count(*) AS traffic_rows
    FROM channel_traffic WHERE country = 'br'
    GROUP BY app_id, date
)
SELECT c.app_id, c.date, c.chart_rows, c.distinct_keys,
       coalesce(t.traffic_rows, 0) AS traffic_rows,
       c.chart_rows * coalesce(t.traffic_rows, 0) AS pairs
FROM c LEFT JOIN t ON c.app_id = t.app_id AND c.date = t.date
