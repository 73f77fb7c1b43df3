SELECT symbol, day, close, daily_return, gap_days,
    CASE WHEN count(daily_return) OVER recent = 20 THEN stddev_samp(daily_return) OVER recent END AS volatility_20
FROM ({{steps/priced_days}})
WINDOW recent AS (PARTITION BY symbol ORDER BY day ROWS 19 PRECEDING)
