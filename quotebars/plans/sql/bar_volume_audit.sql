WITH quotes AS (SELECT *, record_ts AS clock FROM ({{quote_normalize}}))
SELECT window_label, symbol, window_start, {{steps/wrapped_volume}} AS volume_sum,
    CAST(sum(volume) AS VARCHAR) AS exact_volume, sum(volume) > 9223372036854775807 AS wrapped
FROM ({{steps/windows}})
GROUP BY ALL
