-- Market chart rows paired with traffic rows of the same app and day.
SELECT a.app_id, a.position, a.country, a.date, a.score, a.category, b.visits, b.installs, b.title
FROM (SELECT * FROM chart_positions WHERE store = 'google' AND country = 'br') AS a
JOIN (SELECT * FROM channel_traffic WHERE country = 'br') AS b
  ON a.app_id = b.app_id AND a.date = b.date
