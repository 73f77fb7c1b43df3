SELECT symbol, seq, record_ts, open, high, low, close, volume, source, event_time_ms
FROM ({{steps/clean_messages}})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY record_ts DESC, seq DESC) = 1
