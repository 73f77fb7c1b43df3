WITH quotes AS (
    SELECT *, record_ts > lag(record_ts) OVER (PARTITION BY symbol ORDER BY record_ts) + INTERVAL 2 MINUTE AS after_gap
    FROM ({{quote_normalize}})
)
SELECT symbol, min(record_ts) AS started_at, max(record_ts) AS ended_at, count(*) AS quotes,
    CAST(sum(volume) AS BIGINT) AS volume_sum
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY symbol ORDER BY record_ts) AS session FROM quotes)
GROUP BY symbol, session
HAVING ended_at + INTERVAL 3 MINUTE <= (SELECT date_trunc('millisecond', max(record_ts)) FROM quotes)
