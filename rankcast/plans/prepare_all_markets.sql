-- The prepared panel of every active market, means per market.
WITH mk AS (SELECT DISTINCT store, country FROM markets WHERE active),
pairs AS (
    SELECT a.store, a.country, a.app_id, a.date, a.position, a.score, a.category, b.visits, b.installs
    FROM (SELECT c.* FROM chart_positions AS c JOIN mk ON c.store = mk.store AND c.country = mk.country) AS a
    JOIN channel_traffic AS b
      ON a.app_id = b.app_id AND a.date = b.date AND a.country = b.country
),
totals AS (
    SELECT store, country, app_id, date, position, score, category,
           nullif(CAST(coalesce(sum(visits), 0) AS DOUBLE), 0) AS visits,
           nullif(CAST(coalesce(sum(installs), 0) AS DOUBLE), 0) AS installs
    FROM pairs
    WHERE app_id IS NOT NULL AND date IS NOT NULL AND position IS NOT NULL
      AND score IS NOT NULL AND category IS NOT NULL AND NOT isnan(score)
    GROUP BY ALL
),
filled AS (
    SELECT store, country, app_id, date, position, score, category,
           coalesce(visits, avg(visits) OVER (PARTITION BY store, country, app_id)) AS visits,
           coalesce(installs, avg(installs) OVER (PARTITION BY store, country, app_id)) AS installs
    FROM totals
)
SELECT *, CASE WHEN position = 1 THEN 'Top 1'
            WHEN position >= 2 AND position <= 5 THEN 'Top 5'
            WHEN position > 5 AND position <= 10 THEN 'Top 10'
            WHEN position > 10 AND position <= 20 THEN 'Top 20'
            WHEN position > 20 AND position <= 50 THEN 'Top 50'
            WHEN position > 50 AND position <= 100 THEN 'Top 100'
            ELSE 'Top 200' END AS rank_band, CASE WHEN score >= 4 THEN 'positiva' WHEN score < 3 THEN 'negativa' ELSE 'neutra' END AS rating_band
FROM filled
WHERE visits IS NOT NULL AND installs IS NOT NULL
