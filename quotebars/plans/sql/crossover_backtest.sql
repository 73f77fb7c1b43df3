WITH bars AS (
    SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY day ROWS 99 PRECEDING) AS closes
    FROM ({{steps/priced_days}})
),
positions AS (
    SELECT symbol, day, close, daily_return, fast, slow,
        len(closes) >= slow AND list_avg(closes[-fast:]) > 1.000000001 * list_avg(closes[-slow:]) AS holds
    FROM bars, (VALUES (3), (5), (10)) AS fasts (fast), (VALUES (20), (50), (100)) AS slows (slow)
),
steps AS (SELECT *, lag(holds, 1, false) OVER (PARTITION BY symbol, fast, slow ORDER BY day) AS held FROM positions)
SELECT symbol, fast, slow, count(*) FILTER (holds <> held) AS trades, count(*) FILTER (held) AS bars_held,
    product(if(held, 1 + daily_return, 1) * if(holds <> held, 0.999, 1)) AS equity,
    last(close ORDER BY day) / first(close ORDER BY day) AS hold_equity
FROM steps
GROUP BY ALL
