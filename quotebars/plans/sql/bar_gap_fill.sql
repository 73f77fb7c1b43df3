WITH bars AS ({{steps/current_minutes}}),
grid AS (
    SELECT symbol, unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS minute
    FROM bars
    GROUP BY symbol, day
),
matched AS (
    SELECT bars.*, minute, CAST((epoch(minute) - epoch(window_start)) / 60 AS INTEGER) AS stale
    FROM grid ASOF JOIN bars ON grid.symbol = bars.symbol AND grid.minute >= bars.window_start
)
SELECT symbol, minute AS window_start,
    if(stale = 0, open, close) AS open, if(stale = 0, high, close) AS high, if(stale = 0, low, close) AS low, close,
    if(stale = 0, volume_sum, 0) AS volume_sum, if(stale = 0, count, 0) AS count, stale AS stale_minutes
FROM matched
