-- The chart table after the winning restatements are applied.
WITH winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY app_id, date, store, country, category
                                     ORDER BY restated_at DESC, restatement_id DESC) AS rn
        FROM position_restatements
    ) WHERE rn = 1
),
restated AS (
    SELECT c.* FROM chart_positions AS c
    WHERE NOT EXISTS (SELECT 1 FROM winners AS w
                      WHERE w.app_id = c.app_id AND w.date = c.date AND w.store = c.store
                        AND w.country = c.country AND w.category = c.category)
    UNION ALL
    SELECT app_id, date, store, country, category, position, score, restated_at AS captured_at
    FROM winners WHERE lower(op) = 'upsert'
)
SELECT * FROM restated
