symbol, window_start, window_end, window_label,
first(open ORDER BY part) AS open, max(high) AS high, min(low) AS low, last(close ORDER BY part) AS close,
CAST(sum(volume_sum) AS BIGINT) AS volume_sum, CAST(sum(count) AS BIGINT) AS count,
first(source ORDER BY part) AS source,
first(first_event_time_ms ORDER BY part) AS first_event_time_ms,
last(last_event_time_ms ORDER BY part) AS last_event_time_ms
