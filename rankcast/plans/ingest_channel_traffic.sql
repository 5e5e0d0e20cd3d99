-- Traffic rows that ingest publishes.
SELECT * FROM channel_traffic
WHERE NOT (coalesce(visits < 0, false) OR coalesce(installs < 0, false))
