-- Five-day table of every app and scenario from the stand-in forecast.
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
nulled AS (
    SELECT app_id, ds, step,
           CASE WHEN n_points < 2 THEN NULL ELSE yhat END AS yhat,
           CASE WHEN n_points < 2 THEN NULL ELSE yhat_lower END AS yhat_lower,
           CASE WHEN n_points < 2 THEN NULL ELSE yhat_upper END AS yhat_upper
    FROM stand_in
)
SELECT n.app_id, u.uplift_pct, n.step, strftime(n.ds, '%d/%m/%Y') AS date_label,
       CASE WHEN CAST(round_even(n.yhat, 0) AS BIGINT) <= 1 THEN CAST(1 AS BIGINT) ELSE CAST(round_even(n.yhat, 0) AS BIGINT) END AS predicted_position, CASE WHEN CAST(round_even(n.yhat_lower, 0) AS BIGINT) <= 1 THEN CAST(1 AS BIGINT) ELSE CAST(round_even(n.yhat_lower, 0) AS BIGINT) END AS min_position,
       abs(CAST(round_even(n.yhat_upper, 0) AS BIGINT)) AS max_position
FROM nulled AS n CROSS JOIN (VALUES (0), (5), (10), (15), (20), (25)) AS u(uplift_pct)
WHERE n.step > 5
