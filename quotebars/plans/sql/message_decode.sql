WITH messages AS (FROM quote_messages)
SELECT seq, decode_error AS error, symbol, date, time, open, high, low, close, volume, source, fetched_at
FROM ({{steps/decode}})
