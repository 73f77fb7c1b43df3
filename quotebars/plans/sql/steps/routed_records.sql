-- Each record of a routed topic once, with its fields by kind. A field of another kind is null.
WITH records AS (
    SELECT DISTINCT topic, target_table, topic_partition, topic_offset, record_ts, msg_value,
        TRY(decode(msg_value)) AS text
    FROM topic_records
    JOIN (VALUES ('eod-agg-1m', 'eod_agg_1m'), ('eod-agg-daily', 'eod_agg_daily'), ('eod-dlt', 'eod_dlt'))
        AS routes (topic, target_table) USING (topic)
)
SELECT *, topic <> 'eod-dlt' AS is_bar,
    CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object,
    list_transform(
        json_extract(object, ['symbol', 'window_label', 'source', 'raw', 'error']),
        lambda value: CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' END
    ) AS texts,
    list_transform(
        json_extract_string(object, ['window_start', 'window_end', 'ingest_ts']),
        lambda value: CASE WHEN regexp_full_match(value, {{steps/instant}}) THEN TRY_CAST(value AS TIMESTAMPTZ) END
    ) AS instants,
    list_transform(
        json_extract(object, ['open', 'high', 'low', 'close']),
        lambda value: CASE WHEN regexp_matches(value, '^-?\d|^"-?Infinity"$') THEN CAST(value ->> '$' AS DOUBLE) END
    ) AS prices,
    list_transform(
        json_extract(object, ['volume_sum', 'count', 'first_event_time_ms', 'last_event_time_ms']),
        lambda value: CASE WHEN regexp_full_match(value, '-?\d+') THEN TRY_CAST(value AS BIGINT) END
    ) AS integers,
    if(is_bar, texts[1] IS NOT NULL AND instants[1] IS NOT NULL, texts[5] IS NOT NULL) AS loadable
FROM records
