WITH histories AS (
    SELECT symbol, day, (list(close - previous_close) OVER (PARTITION BY symbol ORDER BY day))[2:] AS changes
    FROM ({{steps/priced_days}})
),
smoothed AS (
    SELECT symbol, day, CASE WHEN len(changes) >= 14 THEN list_transform(
        list_transform([1, -1], lambda side: list_transform(changes, lambda change: greatest(0, side * change))),
        lambda moves: list_reduce(moves[15:], lambda average, move: (13 * average + move) / 14, list_avg(moves[1:14]))
    ) END AS averages
    FROM histories
)
SELECT symbol, day, averages[1] AS avg_gain, averages[2] AS avg_loss,
    100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi
FROM smoothed
