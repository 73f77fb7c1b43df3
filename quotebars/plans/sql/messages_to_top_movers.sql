WITH quotes AS (
    SELECT *, date_trunc('minute', record_ts AT TIME ZONE 'UTC') AS minute, CAST(minute AS DATE) AS day
    FROM ({{steps/clean_messages}})
)
SELECT *, {{steps/pct_change}} AS pct_change
FROM (
    SELECT symbol, day, first(open ORDER BY minute, seq) AS first_open, last(close ORDER BY minute, seq) AS last_close
    FROM quotes
    WHERE day = (SELECT max(day) FROM quotes)
    GROUP BY ALL
)
ORDER BY pct_change DESC NULLS LAST, symbol
LIMIT 10
