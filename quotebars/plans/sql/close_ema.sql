SELECT symbol, window_start, close,
    list_reduce(closes, lambda average, value: average + 2 / 13 * (value - average)) AS ema_12,
    list_reduce(closes, lambda average, value: average + 2 / 27 * (value - average)) AS ema_26
FROM (
    SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY window_start) AS closes FROM ({{steps/priced_minutes}})
)
