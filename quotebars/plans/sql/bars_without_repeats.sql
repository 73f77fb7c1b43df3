WITH quotes AS (
    SELECT *, record_ts AS clock
    FROM (SELECT *, struct_pack(date, time, open, high, low, close, volume) AS snapshot FROM ({{quote_normalize}}))
    QUALIFY snapshot IS DISTINCT FROM lag(snapshot) OVER (PARTITION BY symbol, source ORDER BY seq)
)
SELECT {{steps/bar_columns}} FROM ({{steps/windows}}) WHERE window_label = '1m' GROUP BY ALL
