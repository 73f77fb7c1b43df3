WITH parts AS (
    SELECT * EXCLUDE (ingest_ts, day), 1 AS part FROM ({{steps/current_days}})
    UNION ALL
    SELECT *, 2 FROM ({{bars_1d}})
)
SELECT {{steps/rolled_up_columns}},
    CASE WHEN count(*) = 2 THEN 'merged' WHEN min(part) = 1 THEN 'kept' ELSE 'inserted' END AS action
FROM parts
GROUP BY ALL
