-- Without `ingest_ts`, which is the time of the run.
WITH quotes AS (SELECT *, record_ts AS clock, max(record_ts) OVER () AS final_time FROM ({{steps/clean_messages}}))
SELECT {{steps/bar_columns}} FROM ({{steps/windows}}) WHERE closes_at <= final_time GROUP BY ALL
