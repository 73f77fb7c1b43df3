SELECT *, count(*) OVER bar AS copies, count(DISTINCT ingest_ts) OVER bar AS versions
FROM (FROM minute_bars UNION ALL FROM daily_bars)
WINDOW bar AS (PARTITION BY window_label, symbol, window_start)
QUALIFY row_number() OVER (bar ORDER BY ingest_ts DESC) = 1
