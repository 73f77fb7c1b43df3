SELECT symbol, CAST(sum(volume_sum) AS BIGINT) AS total_volume
FROM ({{latest_day_bars}})
GROUP BY symbol
ORDER BY total_volume DESC, symbol
LIMIT 10
