SELECT symbol, window_start, close, count(*) OVER frame AS bars, avg(close) OVER frame AS moving_mean,
    moving_mean + 2 * stddev_pop(close) OVER frame AS upper_band,
    moving_mean - 2 * stddev_pop(close) OVER frame AS lower_band
FROM ({{steps/priced_minutes}})
WINDOW frame AS (PARTITION BY symbol ORDER BY window_start RANGE INTERVAL 19 MINUTE PRECEDING)
