WITH summed AS (
    SELECT symbol, day, CAST(sum(count) AS BIGINT) AS minute_count, CAST(sum(volume_sum) AS BIGINT) AS minute_volume,
        max(high) AS minute_high, min(low) AS minute_low
    FROM ({{steps/current_minutes}})
    GROUP BY ALL
)
SELECT symbol, day, minute_count, count AS daily_count, minute_volume, volume_sum AS daily_volume,
    CASE
        WHEN day < (SELECT coalesce(min(day), 'infinity') FROM summed) THEN 'before_minutes'
        WHEN count IS NULL THEN 'no_daily'
        WHEN minute_count IS NULL THEN 'no_minutes'
        WHEN minute_count <> count THEN 'count_differs'
        WHEN minute_volume <> volume_sum THEN 'volume_differs'
        WHEN minute_high <> high OR minute_low <> low THEN 'range_differs'
        ELSE 'match'
    END AS state
FROM summed FULL JOIN ({{steps/current_days}}) USING (symbol, day)
