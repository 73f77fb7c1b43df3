SELECT topic, symbol AS msg_key, * EXCLUDE (topic) REPLACE (
    strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS window_start,
    strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS window_end
)
FROM (SELECT 'eod-agg-1m' AS topic, * FROM minute_bars UNION ALL SELECT 'eod-agg-daily', * FROM daily_bars)
