SELECT *, CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day
FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY ingest_ts DESC) = 1
