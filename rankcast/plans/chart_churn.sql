-- Apps entering and leaving each chart between consecutive days.
WITH m AS (
    SELECT DISTINCT store, country, category, date, app_id FROM chart_positions
    WHERE date IS NOT NULL AND category IS NOT NULL AND position >= 1
),
prev AS (
    SELECT store, country, category, CAST(date + 1 AS DATE) AS date, app_id FROM m
),
j AS (
    SELECT coalesce(a.store, b.store) AS store, coalesce(a.country, b.country) AS country,
           coalesce(a.category, b.category) AS category, coalesce(a.date, b.date) AS date,
           a.app_id IS NOT NULL AS now, b.app_id IS NOT NULL AS before
    FROM m AS a FULL OUTER JOIN prev AS b
      ON a.store = b.store AND a.country = b.country AND a.category = b.category
     AND a.date = b.date AND a.app_id = b.app_id
)
SELECT store, country, category, date,
       count(*) FILTER (WHERE now) AS members,
       count(*) FILTER (WHERE now AND NOT before) AS entered,
       count(*) FILTER (WHERE before AND NOT now) AS "left"
FROM j
GROUP BY store, country, category, date
HAVING count(*) FILTER (WHERE now) > 0 AND count(*) FILTER (WHERE before) > 0
