WITH decoded AS (SELECT *, CAST(NULL AS VARCHAR) AS decode_error FROM quote_ticks)
SELECT seq, error IS NULL AS valid, error FROM ({{steps/validate}})
