SELECT DISTINCT msg_key, raw, record_ts FROM quote_messages
