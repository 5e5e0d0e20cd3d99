-- Valid forecast requests in normal form.
WITH mk AS (SELECT DISTINCT store, country FROM markets WHERE active),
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
)
SELECT * FROM valid
