WITH RECURSIVE strong AS (FROM ({{watchlist_correlations}}) WHERE correlation >= 0.6),
edges AS (SELECT symbol_a AS symbol, symbol_b AS other FROM strong UNION ALL SELECT symbol_b, symbol_a FROM strong),
reach AS (
    SELECT DISTINCT symbol, symbol AS reached FROM daily_bars
    UNION
    SELECT reach.symbol, other FROM reach JOIN edges ON edges.symbol = reached
),
grouped AS (SELECT symbol, min(reached) AS group_symbol FROM reach GROUP BY symbol)
SELECT symbol, group_symbol, count(*) OVER (PARTITION BY group_symbol) AS group_size,
    (SELECT count(*) FROM edges WHERE edges.symbol = grouped.symbol) AS links
FROM grouped
