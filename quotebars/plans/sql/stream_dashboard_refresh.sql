WITH bars AS (
    SELECT *, CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day
    FROM ({{stream_table_load}})
    WHERE target_table = 'eod_agg_1m'
),
totals AS (
    SELECT day, symbol, CAST(sum(coalesce(volume_sum, 0)) AS BIGINT) AS total_volume,
        first(open ORDER BY window_start, topic_offset DESC, topic_partition DESC) AS first_open,
        last(close ORDER BY window_start, topic_offset, topic_partition) AS last_close
    FROM bars
    WHERE day = (SELECT max(day) FROM bars)
    GROUP BY ALL
)
{{steps/boards}}
