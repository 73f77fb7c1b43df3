SELECT *, window_end + INTERVAL 5 MINUTE > (SELECT max(record_ts) FROM ({{quote_normalize}})) AS provisional
FROM ({{bars_1d}})
