SELECT symbol, window_start, close, CAST(sum(volume_sum) OVER so_far AS BIGINT) AS running_volume,
    sum(close * volume_sum) OVER so_far / nullif(running_volume, 0) AS vwap
FROM ({{steps/priced_minutes}})
WINDOW so_far AS (PARTITION BY symbol, day ORDER BY window_start)
