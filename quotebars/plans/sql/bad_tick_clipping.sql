WITH RECURSIVE passes AS (
    SELECT seq, symbol, CAST(record_ts AT TIME ZONE 'UTC' AS DATE) AS day, close, 0 AS pass, false AS removed
    FROM ({{quote_normalize}})
    WHERE isfinite(close)
    UNION ALL
    SELECT seq, symbol, day, close, pass + 1,
        min(close) OVER own < max(close) OVER own AND abs(close - avg(close) OVER own) > 4 * stddev_samp(close) OVER own
    FROM (FROM passes QUALIFY bool_or(removed OR pass = 0) OVER (PARTITION BY symbol, day) AND NOT removed)
    WINDOW own AS (PARTITION BY symbol, day)
)
SELECT seq, symbol, day, close, pass AS removed_in_round FROM passes WHERE removed
