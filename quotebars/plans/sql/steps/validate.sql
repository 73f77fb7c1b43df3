-- From `decoded`: every row with its `error`.
SELECT * EXCLUDE (decode_error),
    CASE
        WHEN decode_error IS NOT NULL THEN decode_error
        WHEN regexp_full_match(coalesce(symbol, ''), {{steps/blank}}) THEN 'missing_symbol'
        WHEN regexp_full_match(coalesce(date, ''), {{steps/blank}})
            OR regexp_full_match(coalesce(time, ''), {{steps/blank}}) THEN 'missing_datetime'
        WHEN isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) THEN 'invalid_ohlc'
        WHEN volume < 0 THEN 'invalid_volume'
    END AS error
FROM decoded
