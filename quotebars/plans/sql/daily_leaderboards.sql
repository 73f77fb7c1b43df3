WITH totals AS (
    SELECT day, symbol, volume_sum AS total_volume, open AS first_open, close AS last_close
    FROM ({{steps/current_days}})
)
{{steps/boards}}
