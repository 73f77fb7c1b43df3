WITH watched AS ({{steps/watched}}),
moves AS (SELECT symbol, day, daily_return AS move FROM ({{steps/returns}})),
pairs AS (
    SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
    FROM watched AS a JOIN watched AS b ON a.watchlist_id = b.watchlist_id AND a.symbol < b.symbol
)
SELECT symbol_a, symbol_b, count(*) AS days,
    CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move) THEN corr(a.move, b.move) END AS correlation
FROM pairs
JOIN moves AS a ON a.symbol = symbol_a
JOIN moves AS b ON b.symbol = symbol_b AND b.day = a.day
GROUP BY symbol_a, symbol_b
HAVING count(*) >= 10
