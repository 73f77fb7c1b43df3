SELECT *, {{steps/pct_change}} AS pct_change
FROM (
    SELECT symbol, CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day,
        first(open ORDER BY window_start, ingest_ts DESC) AS first_open,
        last(close ORDER BY window_start, ingest_ts) AS last_close
    FROM minute_bars
    GROUP BY ALL
)
