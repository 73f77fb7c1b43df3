SELECT topic_partition, {{steps/bar_columns}}
FROM ({{steps/timed_ticks}})
WHERE window_label = '1m' AND closes_at <= final_time AND (stream_time IS NULL OR closes_at > stream_time)
GROUP BY ALL
