-- Panel rows added, removed or changed by rows arriving after the cut-off.
WITH b_pairs AS (
    SELECT a.app_id, a.date, a.position, a.score, a.category, b.visits, b.installs
    FROM (SELECT * FROM (SELECT * FROM chart_positions WHERE captured_at < TIMESTAMPTZ '2026-06-01 00:00:00+00') WHERE store = 'google' AND country = 'br') AS a
    JOIN (SELECT * FROM (SELECT * FROM channel_traffic WHERE loaded_at < TIMESTAMPTZ '2026-06-01 00:00:00+00') WHERE country = 'br') AS b
      ON a.app_id = b.app_id AND a.date = b.date
),
b_totals AS (
    SELECT app_id, date, position, score, category,
           CAST(coalesce(sum(visits), 0) AS DOUBLE) AS visits,
           CAST(coalesce(sum(installs), 0) AS DOUBLE) AS installs,
           count(*) AS pairs,
           count(visits) = 0 AS visits_all_null,
           count(installs) = 0 AS installs_all_null
    FROM b_pairs
    WHERE app_id IS NOT NULL AND date IS NOT NULL AND position IS NOT NULL
      AND score IS NOT NULL AND category IS NOT NULL AND NOT isnan(score)
    GROUP BY app_id, date, position, score, category
),
b_zeroed AS (
    SELECT app_id, date, position, score, category,
           nullif(visits, 0) AS visits, nullif(installs, 0) AS installs,
           visits_all_null, installs_all_null
    FROM b_totals
),
b_filled AS (
    SELECT app_id, date, position, score, category,
           visits IS NULL AS visits_filled, installs IS NULL AS installs_filled,
           visits_all_null, installs_all_null,
           coalesce(visits, avg(visits) OVER (PARTITION BY app_id)) AS visits,
           coalesce(installs, avg(installs) OVER (PARTITION BY app_id)) AS installs
    FROM b_zeroed
),
b_panel_full AS (
    SELECT *,
           CASE WHEN position = 1 THEN 'Top 1'
            WHEN position >= 2 AND position <= 5 THEN 'Top 5'
            WHEN position > 5 AND position <= 10 THEN 'Top 10'
            WHEN position > 10 AND position <= 20 THEN 'Top 20'
            WHEN position > 20 AND position <= 50 THEN 'Top 50'
            WHEN position > 50 AND position <= 100 THEN 'Top 100'
            ELSE 'Top 200' END AS rank_band,
           CASE WHEN score >= 4 THEN 'positiva' WHEN score < 3 THEN 'negativa' ELSE 'neutra' END AS rating_band
    FROM b_filled
    WHERE visits IS NOT NULL AND installs IS NOT NULL
),
b_panel AS (
    SELECT app_id, date, position, score, category, visits, installs, rank_band, rating_band
    FROM b_panel_full
),
a_pairs AS (
    SELECT a.app_id, a.date, a.position, a.score, a.category, b.visits, b.installs
    FROM (SELECT * FROM chart_positions WHERE store = 'google' AND country = 'br') AS a
    JOIN (SELECT * FROM channel_traffic WHERE country = 'br') AS b
      ON a.app_id = b.app_id AND a.date = b.date
),
a_totals AS (
    SELECT app_id, date, position, score, category,
           CAST(coalesce(sum(visits), 0) AS DOUBLE) AS visits,
           CAST(coalesce(sum(installs), 0) AS DOUBLE) AS installs,
           count(*) AS pairs,
           count(visits) = 0 AS visits_all_null,
           count(installs) = 0 AS installs_all_null
    FROM a_pairs
    WHERE app_id IS NOT NULL AND date IS NOT NULL AND position IS NOT NULL
      AND score IS NOT NULL AND category IS NOT NULL AND NOT isnan(score)
    GROUP BY app_id, date, position, score, category
),
a_zeroed AS (
    SELECT app_id, date, position, score, category,
           nullif(visits, 0) AS visits, nullif(installs, 0) AS installs,
           visits_all_null, installs_all_null
    FROM a_totals
),
a_filled AS (
    SELECT app_id, date, position, score, category,
           visits IS NULL AS visits_filled, installs IS NULL AS installs_filled,
           visits_all_null, installs_all_null,
           coalesce(visits, avg(visits) OVER (PARTITION BY app_id)) AS visits,
           coalesce(installs, avg(installs) OVER (PARTITION BY app_id)) AS installs
    FROM a_zeroed
),
a_panel_full AS (
    SELECT *,
           CASE WHEN position = 1 THEN 'Top 1'
            WHEN position >= 2 AND position <= 5 THEN 'Top 5'
            WHEN position > 5 AND position <= 10 THEN 'Top 10'
            WHEN position > 10 AND position <= 20 THEN 'Top 20'
            WHEN position > 20 AND position <= 50 THEN 'Top 50'
            WHEN position > 50 AND position <= 100 THEN 'Top 100'
            ELSE 'Top 200' END AS rank_band,
           CASE WHEN score >= 4 THEN 'positiva' WHEN score < 3 THEN 'negativa' ELSE 'neutra' END AS rating_band
    FROM a_filled
    WHERE visits IS NOT NULL AND installs IS NOT NULL
),
a_panel AS (
    SELECT app_id, date, position, score, category, visits, installs, rank_band, rating_band
    FROM a_panel_full
),
j AS (
    SELECT coalesce(a.app_id, b.app_id) AS app_id, coalesce(a.date, b.date) AS date,
           coalesce(a.position, b.position) AS position, coalesce(a.score, b.score) AS score,
           coalesce(a.category, b.category) AS category,
           b.app_id IS NOT NULL AS in_before, a.app_id IS NOT NULL AS in_after,
           b.visits AS v0, b.installs AS i0, a.visits, a.installs
    FROM b_panel AS b FULL OUTER JOIN a_panel AS a
      ON a.app_id = b.app_id AND a.date = b.date AND a.position = b.position
     AND a.score = b.score AND a.category = b.category
)
SELECT app_id, date, position, score, category,
       CASE WHEN NOT in_before THEN 'added' WHEN NOT in_after THEN 'removed' ELSE 'changed' END AS change,
       visits, installs
FROM j
WHERE NOT in_before OR NOT in_after
   OR abs(v0 - visits) > 1e-9 * greatest(abs(v0), abs(visits))
   OR abs(i0 - installs) > 1e-9 * greatest(abs(i0), abs(installs))
