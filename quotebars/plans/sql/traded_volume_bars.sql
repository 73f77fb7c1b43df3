WITH minutes AS (
    SELECT symbol, source, date_trunc('minute', make_timestamp(event_time_ms * 1000)) AS minute, max(volume) AS volume
    FROM ({{quote_normalize}})
    GROUP BY ALL
),
running AS (
    SELECT *, max(volume) OVER (PARTITION BY symbol, source, CAST(minute AS DATE) ORDER BY minute) AS running_volume
    FROM minutes
)
SELECT symbol, source, minute AT TIME ZONE 'UTC' AS window_start, running_volume,
    running_volume - lag(running_volume, 1, 0) OVER same_day AS traded_volume
FROM running
WINDOW same_day AS (PARTITION BY symbol, source, CAST(minute AS DATE) ORDER BY minute)
