SELECT topic, topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    count(DISTINCT topic_offset) AS records, count(*) - records AS redelivered, count(*) FILTER (gap > 0) AS gaps,
    CAST(sum(greatest(gap, 0)) AS BIGINT) AS missing, greatest(max(gap), 0) AS longest_gap
FROM (
    SELECT *,
        topic_offset - 1 - lag(topic_offset) OVER (PARTITION BY topic, topic_partition ORDER BY topic_offset) AS gap
    FROM topic_records
)
GROUP BY topic, topic_partition
