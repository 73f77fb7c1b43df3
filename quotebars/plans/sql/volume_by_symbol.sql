SELECT symbol, CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day, CAST(sum(volume_sum) AS BIGINT) AS total_volume,
    count(*) AS bars, CAST(sum(count) AS BIGINT) AS quotes
FROM minute_bars
GROUP BY ALL
