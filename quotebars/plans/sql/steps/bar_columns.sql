symbol, window_start, window_end, window_label,
first(open ORDER BY seq) AS open, max(high) AS high, min(low) AS low, last(close ORDER BY seq) AS close,
{{steps/wrapped_volume}} AS volume_sum, count(*) AS count, first(source ORDER BY seq) AS source,
first(event_time_ms ORDER BY seq) AS first_event_time_ms, last(event_time_ms ORDER BY seq) AS last_event_time_ms
