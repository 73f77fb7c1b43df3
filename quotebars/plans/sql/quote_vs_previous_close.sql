WITH quotes AS (SELECT *, CAST(record_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM ({{quote_normalize}})),
matched AS (
    SELECT seq, quotes.symbol, record_ts, quotes.close, bars.day AS previous_day, bars.close AS previous_close,
        (quotes.close - bars.close) / bars.close * 100 AS pct_change
    FROM quotes ASOF LEFT JOIN ({{steps/priced_days}}) AS bars ON quotes.symbol = bars.symbol AND quotes.day > bars.day
)
SELECT * REPLACE (CASE WHEN isfinite(pct_change) THEN pct_change END AS pct_change) FROM matched
