WITH parts AS (
    SELECT bars.* EXCLUDE (window_start, window_end, window_label), bars.window_start AS part, label AS window_label,
        time_bucket(size, part AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS start,
        start AS window_start, start + size AS window_end
    FROM ({{steps/current_minutes}}) AS bars,
        (VALUES ('5m', INTERVAL 5 MINUTE), ('15m', INTERVAL 15 MINUTE), ('1h', INTERVAL 1 HOUR)) AS grains (label, size)
)
SELECT {{steps/rolled_up_columns}}, count(*) AS minutes FROM parts GROUP BY ALL
