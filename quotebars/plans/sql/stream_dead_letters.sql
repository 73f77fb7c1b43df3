-- Without `ingest_ts`, which is the time of the run.
WITH messages AS (FROM quote_messages),
decoded AS MATERIALIZED ({{steps/decode}})
SELECT seq, msg_key, raw, error FROM ({{steps/validate}}) WHERE error IS NOT NULL
