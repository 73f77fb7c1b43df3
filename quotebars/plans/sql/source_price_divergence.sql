WITH quotes AS (FROM ({{quote_normalize}}) WHERE isfinite(close) AND close > 0),
anchors AS (
    SELECT symbol, record_ts, last(close ORDER BY seq) AS close FROM quotes WHERE source = 'feed-amber' GROUP BY ALL
),
gaps AS (
    SELECT others.symbol, source,
        CASE WHEN others.record_ts <= anchors.record_ts + INTERVAL 60 SECOND
            THEN abs(others.close - anchors.close) / anchors.close
        END AS gap
    FROM (FROM quotes WHERE source <> 'feed-amber') AS others
    ASOF LEFT JOIN anchors ON others.symbol = anchors.symbol AND others.record_ts >= anchors.record_ts
)
SELECT symbol, source, count(*) AS quotes, count(gap) AS matched, avg(gap) AS mean_gap, max(gap) AS max_gap
FROM gaps
GROUP BY ALL
