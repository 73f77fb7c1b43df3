SELECT *, 100 * product(1 + mean_return) OVER (ORDER BY day) AS index_level
FROM (
    SELECT day, count(*) FILTER (close > previous_close) AS advancers,
        count(*) FILTER (close < previous_close) AS decliners, count(*) FILTER (close = previous_close) AS unchanged,
        avg(daily_return) AS mean_return, median(daily_return) AS median_return
    FROM ({{steps/returns}})
    GROUP BY day
)
