-- One current catalog record per app, with its number of versions.
SELECT app_id, store, title, developer, category, released_on, description, updated_at, versions
FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY updated_at DESC) AS rn,
           count(*) OVER (PARTITION BY app_id) AS versions
    FROM app_catalog
) WHERE rn = 1
