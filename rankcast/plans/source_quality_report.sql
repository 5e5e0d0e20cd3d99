-- Raw rows breaking each data rule, per table, country and rule.
SELECT table_name, country, rule, CAST(violations AS BIGINT) AS violations FROM (
    SELECT 'chart_positions' AS table_name, country, 'null_date' AS rule, count(*) FILTER (WHERE date IS NULL) AS violations FROM chart_positions GROUP BY country
    UNION ALL
    SELECT 'chart_positions' AS table_name, country, 'null_category' AS rule, count(*) FILTER (WHERE category IS NULL) AS violations FROM chart_positions GROUP BY country
    UNION ALL
    SELECT 'chart_positions' AS table_name, country, 'null_position' AS rule, count(*) FILTER (WHERE position IS NULL) AS violations FROM chart_positions GROUP BY country
    UNION ALL
    SELECT 'chart_positions' AS table_name, country, 'position_below_1' AS rule, count(*) FILTER (WHERE position < 1) AS violations FROM chart_positions GROUP BY country
    UNION ALL
    SELECT 'chart_positions' AS table_name, country, 'null_or_nan_score' AS rule, count(*) FILTER (WHERE score IS NULL OR isnan(score)) AS violations FROM chart_positions GROUP BY country
    UNION ALL
    SELECT 'chart_positions' AS table_name, country, 'store_not_lower_trimmed' AS rule, count(*) FILTER (WHERE store <> lower(trim(store))) AS violations FROM chart_positions GROUP BY country
    UNION ALL
    SELECT 'chart_positions' AS table_name, country, 'country_not_lower_trimmed' AS rule, count(*) FILTER (WHERE country <> lower(trim(country))) AS violations FROM chart_positions GROUP BY country
    UNION ALL
    SELECT 'chart_positions', country, 'repeated_row', sum(n - 1) FROM (
        SELECT country, count(*) AS n FROM chart_positions
        GROUP BY app_id, date, store, country, category, position, score, captured_at) GROUP BY country
    UNION ALL
    SELECT 'chart_positions', country, 'rescraped_key', sum(n - 1) FROM (
        SELECT country, count(*) AS n FROM chart_positions
        GROUP BY app_id, date, store, country, category) GROUP BY country
    UNION ALL
    SELECT 'channel_traffic' AS table_name, country, 'null_visits' AS rule, count(*) FILTER (WHERE visits IS NULL) AS violations FROM channel_traffic GROUP BY country
    UNION ALL
    SELECT 'channel_traffic' AS table_name, country, 'null_installs' AS rule, count(*) FILTER (WHERE installs IS NULL) AS violations FROM channel_traffic GROUP BY country
    UNION ALL
    SELECT 'channel_traffic' AS table_name, country, 'negative_count' AS rule, count(*) FILTER (WHERE visits < 0 OR installs < 0) AS violations FROM channel_traffic GROUP BY country
    UNION ALL
    SELECT 'channel_traffic' AS table_name, country, 'installs_above_visits' AS rule, count(*) FILTER (WHERE installs > visits) AS violations FROM channel_traffic GROUP BY country
    UNION ALL
    SELECT 'channel_traffic' AS table_name, country, 'country_not_lower_trimmed' AS rule, count(*) FILTER (WHERE country <> lower(trim(country))) AS violations FROM channel_traffic GROUP BY country
    UNION ALL
    SELECT 'channel_traffic' AS table_name, country, 'late_row' AS rule, count(*) FILTER (WHERE epoch_us(loaded_at) > (date - DATE '1970-01-01' + 2) * 86400000000) AS violations FROM channel_traffic GROUP BY country
    UNION ALL
    SELECT 'channel_traffic', country, 'repeated_row', sum(n - 1) FROM (
        SELECT country, count(*) AS n FROM channel_traffic
        GROUP BY app_id, date, country, channel, campaign, visits, installs, title, loaded_at) GROUP BY country
) WHERE violations > 0
