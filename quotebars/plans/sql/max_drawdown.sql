WITH falls AS (
    SELECT symbol, day, close, max(close) OVER (PARTITION BY symbol ORDER BY day) AS peak, (peak - close) / peak AS fall
    FROM ({{steps/priced_days}})
),
worst AS (FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, day) = 1)
SELECT symbol, fall AS max_drawdown,
    (SELECT min(day) FROM falls WHERE symbol = worst.symbol AND worst.fall > 0 AND close = worst.peak) AS peak_day,
    CASE WHEN fall > 0 THEN day END AS trough_day,
    (
        SELECT min(day) FROM falls
        WHERE symbol = worst.symbol AND worst.fall > 0 AND day > worst.day AND close >= worst.peak
    ) AS recovery_day
FROM worst
