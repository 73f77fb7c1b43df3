WITH messages AS (FROM quote_messages),
decoded AS MATERIALIZED ({{steps/decode}})
FROM ({{steps/clean}})
