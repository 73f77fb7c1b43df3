-- The clean ticks in their windows, with the stream time and final time of their partition.
WITH quotes AS (
    SELECT *, record_ts AS clock,
        max(record_ts) OVER (
            PARTITION BY topic_partition ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS stream_time,
        max(record_ts) OVER (PARTITION BY topic_partition) AS final_time
    FROM ({{quote_normalize}})
)
{{steps/windows}}
