SELECT symbol, window_start AS time, close AS value
FROM ({{steps/current_minutes}})
WINDOW same_hour AS (PARTITION BY symbol, date_trunc('hour', window_start AT TIME ZONE 'UTC'))
QUALIFY 1 IN (
    row_number() OVER (same_hour ORDER BY window_start),
    row_number() OVER (same_hour ORDER BY window_start DESC),
    row_number() OVER (same_hour ORDER BY close, window_start),
    row_number() OVER (same_hour ORDER BY close DESC, window_start)
)
