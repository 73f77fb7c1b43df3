WITH messages AS (
    SELECT ingest_ts AS refused_at, raw[strpos(raw, '{'):] AS raw
    FROM (SELECT DISTINCT * FROM dead_letters WHERE contains(raw, '{'))
),
decoded AS MATERIALIZED ({{steps/decode}})
SELECT refused_at, raw AS repaired,
    symbol, date, time, open, high, low, close, volume, source, fetched_at, event_time_ms
FROM ({{steps/clean}})
