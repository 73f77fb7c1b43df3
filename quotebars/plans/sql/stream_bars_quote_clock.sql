-- Without `ingest_ts`, which is the time of the run.
WITH timed AS (
    SELECT *, if(event_time_ms > 0, make_timestamptz(event_time_ms * 1000), record_ts) AS clock
    FROM ({{steps/clean_messages}})
),
quotes AS (SELECT *, max(clock) OVER () AS final_time FROM timed WHERE clock <= record_ts + INTERVAL 1 MINUTE)
SELECT {{steps/bar_columns}} FROM ({{steps/windows}}) WHERE closes_at <= final_time GROUP BY ALL
