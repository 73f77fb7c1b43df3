WITH decoded AS (SELECT *, CAST(NULL AS VARCHAR) AS decode_error FROM quote_ticks)
FROM ({{steps/clean}})
