WITH cases AS (
    FROM (VALUES ('1m'), ('1d')) AS labels (window_label),
        (VALUES (0), (15), (60), (300), (900), (3600)) AS graces (grace_seconds)
),
judged AS (
    SELECT *, window_end + to_seconds(grace_seconds) <= stream_time AS late
    FROM cases LEFT JOIN ({{steps/timed_ticks}}) USING (window_label)
)
SELECT window_label, grace_seconds, count(seq) AS quotes, count(*) FILTER (late) AS dropped,
    CAST(coalesce(sum(volume) FILTER (late), 0) AS BIGINT) AS dropped_volume,
    count(DISTINCT (symbol, window_start)) FILTER (late) AS bars_affected
FROM judged
GROUP BY ALL
