-- Chart scrapes that ingest publishes, NaN scores as NULL.
SELECT app_id, date, store, country, category, position,
       CASE WHEN isnan(score) THEN NULL ELSE score END AS score, captured_at
FROM chart_positions
WHERE date IS NOT NULL AND category IS NOT NULL AND position IS NOT NULL AND position >= 1
