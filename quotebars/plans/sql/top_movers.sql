SELECT symbol, pct_change
FROM ({{change_by_symbol}})
QUALIFY day = max(day) OVER ()
ORDER BY pct_change DESC NULLS LAST, symbol
LIMIT 10
