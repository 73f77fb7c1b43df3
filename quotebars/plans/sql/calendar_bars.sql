WITH parts AS (
    SELECT bars.* EXCLUDE (window_start, window_end, window_label), day AS part, label AS window_label,
        CAST(date_trunc(unit, day) AS TIMESTAMP) AS start,
        start AT TIME ZONE 'UTC' AS window_start, (start + size) AT TIME ZONE 'UTC' AS window_end
    FROM ({{steps/current_days}}) AS bars,
        (VALUES ('1w', 'week', INTERVAL 7 DAY), ('1mo', 'month', INTERVAL 1 MONTH)) AS periods (label, unit, size)
)
SELECT {{steps/rolled_up_columns}}, count(*) AS days FROM parts GROUP BY ALL
