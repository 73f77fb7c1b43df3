WITH loaded AS (FROM ({{steps/routed_records}}) WHERE loadable)
SELECT target_table, topic_partition, topic_offset, texts[1] AS symbol,
    instants[1] AS window_start, instants[2] AS window_end, texts[2] AS window_label,
    prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close,
    integers[1] AS volume_sum, integers[2] AS count, texts[3] AS source,
    integers[3] AS first_event_time_ms, integers[4] AS last_event_time_ms,
    CAST(NULL AS VARCHAR) AS raw, CAST(NULL AS VARCHAR) AS error, instants[3] AS ingest_ts
FROM loaded
WHERE is_bar
UNION ALL BY NAME
SELECT target_table, topic_partition, topic_offset, texts[4] AS raw, texts[5] AS error, instants[3] AS ingest_ts
FROM loaded
WHERE NOT is_bar
