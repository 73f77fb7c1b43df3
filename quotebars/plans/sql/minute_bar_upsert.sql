WITH stored AS (SELECT * EXCLUDE (ingest_ts, day) FROM ({{steps/current_minutes}})),
rebuilt AS ({{bars_1m}})
SELECT *, 'kept' AS action FROM stored ANTI JOIN rebuilt USING (symbol, window_start)
UNION ALL
SELECT *, 'inserted' FROM rebuilt ANTI JOIN stored USING (symbol, window_start)
UNION ALL
SELECT *, 'replaced' FROM rebuilt SEMI JOIN stored USING (symbol, window_start)
