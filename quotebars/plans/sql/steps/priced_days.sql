SELECT *, lag(close) OVER history AS previous_close, close / previous_close - 1 AS daily_return,
    CAST(day - lag(day) OVER history AS INTEGER) AS gap_days
FROM ({{steps/current_days}})
WHERE isfinite(close) AND close > 0
WINDOW history AS (PARTITION BY symbol ORDER BY day)
