-- Focal and competitor chart data of each valid request on the stand-in forecast.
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
),
rs AS (
    SELECT app_id, date AS ds, CAST(min(position) AS DOUBLE) AS y, count(*) AS n_rows
    FROM panel
    GROUP BY app_id, date
),
calendar AS (
    SELECT app_id, ds, 0 AS step FROM rs
    UNION ALL
    SELECT l.app_id, CAST(l.last_ds + CAST(g.k AS INTEGER) AS DATE) AS ds, CAST(g.k AS INTEGER) AS step
    FROM (SELECT app_id, max(ds) AS last_ds FROM rs GROUP BY app_id) AS l,
         generate_series(1, 10) AS g(k)
),
stand_in AS (
    SELECT c.app_id, c.ds, CAST(c.step AS INTEGER) AS step,
           b.b - c.step / 2.0 AS yhat,
           b.b - c.step / 2.0 - 1 - c.step / 4.0 AS yhat_lower,
           b.b - c.step / 2.0 + 1 + c.step / 8.0 AS yhat_upper,
           b.n_points
    FROM calendar AS c
    JOIN (SELECT app_id, min(y) AS b, count(*) AS n_points FROM rs GROUP BY app_id) AS b
      ON c.app_id = b.app_id
),
mk AS (SELECT DISTINCT store, country FROM markets WHERE active),
pairs_all AS (
    SELECT a.store, a.country, a.app_id, a.date, a.position, a.score, a.category, b.visits, b.installs
    FROM (SELECT c.* FROM chart_positions AS c JOIN mk ON c.store = mk.store AND c.country = mk.country) AS a
    JOIN channel_traffic AS b
      ON a.app_id = b.app_id AND a.date = b.date AND a.country = b.country
),
totals_all AS (
    SELECT store, country, app_id, date, position, score, category,
           nullif(CAST(coalesce(sum(visits), 0) AS DOUBLE), 0) AS visits,
           nullif(CAST(coalesce(sum(installs), 0) AS DOUBLE), 0) AS installs
    FROM pairs_all
    WHERE app_id IS NOT NULL AND date IS NOT NULL AND position IS NOT NULL
      AND score IS NOT NULL AND category IS NOT NULL AND NOT isnan(score)
    GROUP BY ALL
),
filled_all AS (
    SELECT store, country, app_id,
           coalesce(visits, avg(visits) OVER (PARTITION BY store, country, app_id)) AS visits,
           coalesce(installs, avg(installs) OVER (PARTITION BY store, country, app_id)) AS installs
    FROM totals_all
),
apps AS (
    SELECT DISTINCT store, country, app_id FROM filled_all
    WHERE visits IS NOT NULL AND installs IS NOT NULL
),
req AS (
    SELECT request_id, requested_at, store, country, trim(focal_app_id) AS focal_app_id,
           competitor_ids, uplift_pct
    FROM forecast_requests
),
listed AS (
    SELECT request_id, store, country, unnest(competitor_ids) AS raw_id,
           generate_subscripts(competitor_ids, 1) AS pos
    FROM req
),
known AS (
    SELECT l.request_id, trim(l.raw_id) AS app_id, min(l.pos) AS pos
    FROM listed AS l
    JOIN apps AS a ON a.store = l.store AND a.country = l.country AND a.app_id = trim(l.raw_id)
    WHERE l.raw_id IS NOT NULL
    GROUP BY 1, 2
),
comp_lists AS (
    SELECT request_id, list(app_id ORDER BY pos) AS competitors FROM known GROUP BY request_id
),
valid AS (
    SELECT r.request_id, r.requested_at, r.focal_app_id,
           coalesce(c.competitors, CAST([] AS VARCHAR[])) AS competitors, r.uplift_pct
    FROM req AS r
    LEFT JOIN comp_lists AS c ON c.request_id = r.request_id
    WHERE r.uplift_pct IN (0, 5, 10, 15, 20, 25)
      AND EXISTS (SELECT 1 FROM apps AS a
                  WHERE a.store = r.store AND a.country = r.country AND a.app_id = r.focal_app_id)
),
focal_len AS (SELECT app_id, count(*) AS n FROM rs GROUP BY app_id),
numbered AS (SELECT app_id, ds, y, row_number() OVER (PARTITION BY app_id ORDER BY ds) AS rn FROM rs),
comp AS (
    SELECT request_id, focal_app_id, uplift_pct, unnest(competitors) AS app_id FROM valid
)
SELECT v.request_id, v.focal_app_id, v.uplift_pct, v.focal_app_id AS app_id, 'focal' AS role,
       'observed' AS kind, 'Observados' AS label, s.ds, s.y AS value,
       CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper
FROM valid AS v JOIN rs AS s ON s.app_id = v.focal_app_id
UNION ALL
SELECT v.request_id, v.focal_app_id, v.uplift_pct, v.focal_app_id, 'focal', 'forecast',
       'Previsões de Posição de Categoria', f.ds,
       CAST(CASE WHEN CAST(round_even(f.yhat, 0) AS BIGINT) <= 1 THEN CAST(1 AS BIGINT) ELSE CAST(round_even(f.yhat, 0) AS BIGINT) END AS DOUBLE), CAST(CASE WHEN CAST(round_even(f.yhat_lower, 0) AS BIGINT) <= 1 THEN CAST(1 AS BIGINT) ELSE CAST(round_even(f.yhat_lower, 0) AS BIGINT) END AS DOUBLE),
       CAST(abs(CAST(round_even(f.yhat_upper, 0) AS BIGINT)) AS DOUBLE)
FROM valid AS v JOIN stand_in AS f ON f.app_id = v.focal_app_id
WHERE f.step >= 1
UNION ALL
SELECT c.request_id, c.focal_app_id, c.uplift_pct, c.app_id, 'competitor', 'observed',
       'Observados do ' || c.app_id, nb.ds, nb.y, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM comp AS c
JOIN numbered AS nb ON nb.app_id = c.app_id
LEFT JOIN focal_len AS fl ON fl.app_id = c.focal_app_id
WHERE nb.rn <= coalesce(fl.n, 0)
UNION ALL
SELECT c.request_id, c.focal_app_id, c.uplift_pct, c.app_id, 'competitor', 'forecast',
       'Previsão ' || c.app_id, f.ds, CAST(CASE WHEN CAST(round_even(f.yhat_lower, 0) AS BIGINT) <= 1 THEN CAST(1 AS BIGINT) ELSE CAST(round_even(f.yhat_lower, 0) AS BIGINT) END AS DOUBLE),
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM comp AS c JOIN stand_in AS f ON f.app_id = c.app_id
WHERE f.step >= 1
