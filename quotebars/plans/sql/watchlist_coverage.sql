WITH watched AS (SELECT symbol, count(*) AS lists FROM ({{steps/watched}}) GROUP BY symbol),
stored AS (SELECT symbol, max(window_start) AS last_bar FROM minute_bars GROUP BY symbol)
SELECT symbol, coalesce(lists, 0) AS watchlists, last_bar,
    CASE
        WHEN lists IS NULL THEN 'unwatched'
        WHEN last_bar IS NULL THEN 'never'
        WHEN last_bar IN (SELECT window_start FROM ({{latest_day_bars}})) THEN 'current'
        ELSE 'stale'
    END AS state
FROM watched FULL JOIN stored USING (symbol)
