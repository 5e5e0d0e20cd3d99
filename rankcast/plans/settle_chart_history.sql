-- One settled row per app, day and chart of every market, with its traffic.
WITH chart AS (
    SELECT lower(trim(store)) AS store, lower(trim(country)) AS country, category, app_id, date, position,
           CASE WHEN isnan(score) THEN NULL ELSE score END AS score, captured_at
    FROM chart_positions WHERE date IS NOT NULL AND category IS NOT NULL AND position >= 1
),
scraped AS (
    SELECT * FROM chart
    QUALIFY row_number() OVER (PARTITION BY store, country, category, app_id, date
                               ORDER BY captured_at DESC, position, score NULLS LAST) = 1
),
restated AS (
    SELECT * REPLACE (lower(trim(store)) AS store, lower(trim(country)) AS country) FROM position_restatements
),
winners AS (
    SELECT * FROM restated
    QUALIFY row_number() OVER (PARTITION BY store, country, category, app_id, date
                               ORDER BY restated_at DESC, restatement_id DESC) = 1
),
settled AS (
    SELECT store, country, category, app_id, date, position, score FROM scraped
    ANTI JOIN winners USING (store, country, category, app_id, date)
    UNION ALL
    SELECT store, country, category, app_id, date, position, CASE WHEN isnan(score) THEN NULL ELSE score END
    FROM winners WHERE lower(op) = 'upsert' AND position >= 1
),
traffic AS (
    SELECT DISTINCT * REPLACE (lower(trim(country)) AS country) FROM channel_traffic
    WHERE coalesce(visits, 0) >= 0 AND coalesce(installs, 0) >= 0
),
days AS (
    SELECT country, app_id, date, CAST(sum(visits) AS BIGINT) AS visits, CAST(sum(installs) AS BIGINT) AS installs
    FROM traffic GROUP BY ALL
)
SELECT store, country, category, app_id, date, position, score, visits, installs
FROM settled LEFT JOIN days USING (country, app_id, date)
