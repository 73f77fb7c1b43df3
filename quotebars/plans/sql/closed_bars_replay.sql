WITH quotes AS (
    SELECT *, record_ts AS clock, max(record_ts) OVER () AS final_time,
        max(record_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM ({{steps/clean_messages}})
)
SELECT {{steps/bar_columns}}
FROM ({{steps/windows}})
WHERE closes_at <= final_time AND (stream_time IS NULL OR closes_at > stream_time)
GROUP BY ALL
