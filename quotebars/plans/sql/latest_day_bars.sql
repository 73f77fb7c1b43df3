FROM minute_bars
QUALIFY CAST(window_start AT TIME ZONE 'UTC' AS DATE) = max(CAST(window_start AT TIME ZONE 'UTC' AS DATE)) OVER ()
