WITH judged AS (
    SELECT window_label, symbol, window_start,
        open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 AS not_positive,
        isinf(open) OR isinf(high) OR isinf(low) OR isinf(close) AS not_finite,
        high < low AS inverted,
        open > high OR close > high OR open < low OR close < low AS outside_range,
        last_event_time_ms < first_event_time_ms AS time_reversed
    FROM (FROM ({{steps/current_minutes}}) UNION ALL FROM ({{steps/current_days}}))
)
SELECT window_label, symbol, window_start, issue
FROM judged UNPIVOT (applies FOR issue IN (not_positive, not_finite, inverted, outside_range, time_reversed))
WHERE applies
