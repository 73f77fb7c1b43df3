SELECT seq, window_label, topic_partition, symbol, record_ts, window_start, stream_time
FROM ({{steps/timed_ticks}})
WHERE closes_at <= stream_time
