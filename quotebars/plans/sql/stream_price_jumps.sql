SELECT seq, symbol, source, record_ts, close, lag(seq) OVER series AS previous_seq,
    lag(close) OVER series AS previous_close, (close - previous_close) / previous_close AS jump
FROM ({{quote_normalize}})
WHERE isfinite(close) AND close > 0
WINDOW series AS (PARTITION BY symbol, source ORDER BY seq)
QUALIFY abs(jump) > CAST(0.05 AS DOUBLE)
