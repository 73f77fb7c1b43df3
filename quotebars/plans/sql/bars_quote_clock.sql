WITH quotes AS (
    SELECT *, if(event_time_ms > 0, make_timestamptz(event_time_ms * 1000), record_ts) AS clock
    FROM ({{quote_normalize}})
)
SELECT {{steps/bar_columns}} FROM ({{steps/windows}}) GROUP BY ALL
