WITH quotes AS (
    SELECT record_ts AS clock, valid_ts IS NOT NULL AS valid, max(valid_ts) OVER () AS final_time,
        max(valid_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM quote_messages LEFT JOIN (SELECT seq, record_ts AS valid_ts FROM ({{steps/clean_messages}})) USING (seq)
)
SELECT CAST(clock AT TIME ZONE 'UTC' AS DATE) AS day, window_label, count(*) AS messages,
    count(*) FILTER (NOT valid) AS refused,
    count(*) FILTER (valid AND closes_at <= stream_time) AS late,
    count(*) FILTER (valid AND closes_at > final_time) AS withheld,
    messages - refused - late - withheld AS emitted
FROM ({{steps/windows}})
GROUP BY day, window_label
