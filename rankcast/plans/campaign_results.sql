-- Traffic of each campaign, and the app's mean daily rank in the week before, during and in the week after it.
WITH campaigns AS (
    SELECT country, app_id, trim(campaign) AS campaign, min(date) AS first_day, max(date) AS last_day,
           CAST(sum(visits) AS BIGINT) AS visits, CAST(sum(installs) AS BIGINT) AS installs
    FROM (SELECT DISTINCT * FROM channel_traffic WHERE coalesce(visits, 0) >= 0 AND coalesce(installs, 0) >= 0)
    WHERE trim(campaign) <> ''
    GROUP BY ALL
),
daily AS (
    SELECT store, country, app_id, date, min(position) AS position
    FROM chart_positions SEMI JOIN (SELECT * FROM markets WHERE active) USING (store, country)
    WHERE date IS NOT NULL AND category IS NOT NULL AND position >= 1
    GROUP BY ALL
)
SELECT store, country, app_id, campaign, first_day, last_day, visits, installs,
       avg(position) FILTER (date BETWEEN first_day - 7 AND first_day - 1) AS rank_before,
       avg(position) FILTER (date BETWEEN first_day AND last_day) AS rank_during,
       avg(position) FILTER (date BETWEEN last_day + 1 AND last_day + 7) AS rank_after
FROM campaigns JOIN daily USING (country, app_id)
GROUP BY ALL
