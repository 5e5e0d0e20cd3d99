-- Apps new in a chart: how many were there 1 to 10 days after they entered, and their median position.
WITH daily AS (
    SELECT store, country, category, app_id, date, min(position) AS position
    FROM chart_positions SEMI JOIN (SELECT * FROM markets WHERE active) USING (store, country)
    WHERE date IS NOT NULL AND category IS NOT NULL AND position >= 1
    GROUP BY ALL
),
opened AS (SELECT store, country, category, min(date) AS opened FROM daily GROUP BY ALL),
entries AS (
    SELECT store, country, category, app_id, min(date) AS entered, arg_min(position, date) AS place
    FROM daily GROUP BY ALL
),
days AS (
    SELECT e.*, CAST(d.day AS INTEGER) AS day
    FROM entries e JOIN opened USING (store, country, category), range(1, 11) AS d(day)
    WHERE entered > opened
      AND EXISTS (SELECT 1 FROM daily m WHERE m.store = e.store AND m.country = e.country AND m.date = e.entered + CAST(d.day AS INTEGER))
)
SELECT d.store, d.country, d.category,
       CASE WHEN place = 1 THEN 'Top 1' WHEN place <= 5 THEN 'Top 5' WHEN place <= 10 THEN 'Top 10' WHEN place <= 20 THEN 'Top 20'
            WHEN place <= 50 THEN 'Top 50' WHEN place <= 100 THEN 'Top 100' ELSE 'Top 200' END AS entry_band,
       day, count(*) AS entrants, count(p.position) AS charted, median(p.position) AS median_position
FROM days d LEFT JOIN daily p
  ON p.store = d.store AND p.country = d.country AND p.category = d.category AND p.app_id = d.app_id AND p.date = d.entered + d.day
GROUP BY ALL
