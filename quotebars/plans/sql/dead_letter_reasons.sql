SELECT day, reason, count(*) AS letters, count(DISTINCT raw) AS payloads,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS share, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
FROM (
    SELECT *, CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE) AS day, split_part(error, ':', 1) AS reason FROM dead_letters
)
GROUP BY day, reason
