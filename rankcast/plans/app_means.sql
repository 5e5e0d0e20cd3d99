-- Per-app means of the non-missing daily totals.
WITH pairs AS (
    SELECT a.app_id, a.date, a.position, a.score, a.category, b.visits, b.installs
    FROM (SELECT * FROM chart_positions WHERE store = 'google' AND country = 'br') AS a
    JOIN (SELECT * FROM channel_traffic WHERE country = 'br') AS b
      ON a.app_id = b.app_id AND a.date = b.date
),
totals AS (
    SELECT app_id, date, position, score, category,
           CAST(coalesce(sum(visits), 0) AS DOUBLE) AS visits,
           CAST(coalesce(sum(installs), 0) AS DOUBLE) AS installs,
           count(*) AS pairs,
           count(visits) = 0 AS visits_all_null,
           count(installs) = 0 AS installs_all_null
    FROM pairs
    WHERE app_id IS NOT NULL AND date IS NOT NULL AND position IS NOT NULL
      AND score IS NOT NULL AND category IS NOT NULL AND NOT isnan(score)
    GROUP BY app_id, date, position, score, category
),
zeroed AS (
    SELECT app_id, date, position, score, category,
           nullif(visits, 0) AS visits, nullif(installs, 0) AS installs,
           visits_all_null, installs_all_null
    FROM totals
),
filled AS (
    SELECT app_id, date, position, score, category,
           visits IS NULL AS visits_filled, installs IS NULL AS installs_filled,
           visits_all_null, installs_all_null,
           coalesce(visits, avg(visits) OVER (PARTITION BY app_id)) AS visits,
           coalesce(installs, avg(installs) OVER (PARTITION BY app_id)) AS installs
    FROM zeroed
),
panel_full AS (
    SELECT *,
           CASE WHEN position = 1 THEN 'Top 1'
            WHEN position >= 2 AND position <= 5 THEN 'Top 5'
            WHEN position > 5 AND position <= 10 THEN 'Top 10'
            WHEN position > 10 AND position <= 20 THEN 'Top 20'
            WHEN position > 20 AND position <= 50 THEN 'Top 50'
            WHEN position > 50 AND position <= 100 THEN 'Top 100'
            ELSE 'Top 200' END AS rank_band,
           CASE WHEN score >= 4 THEN 'positiva' WHEN score < 3 THEN 'negativa' ELSE 'neutra' END AS rating_band
    FROM filled
    WHERE visits IS NOT NULL AND installs IS NOT NULL
),
panel AS (
    SELECT app_id, date, position, score, category, visits, installs, rank_band, rating_band
    FROM panel_full
)
SELECT app_id, avg(visits) AS mean_visits, avg(installs) AS mean_installs, count(*) AS days,
       count(*) FILTER (WHERE visits IS NULL) AS missing_visits,
       count(*) FILTER (WHERE installs IS NULL) AS missing_installs
FROM zeroed
GROUP BY app_id
