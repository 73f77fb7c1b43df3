SELECT symbol, count(*) AS returns,
    CASE WHEN min(market) < max(market) THEN regr_intercept(own, market) END AS alpha,
    CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
    CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) ** 2 END AS r_squared
FROM (SELECT symbol, daily_return AS own, avg(daily_return) OVER (PARTITION BY day) AS market FROM ({{steps/returns}}))
GROUP BY symbol
HAVING count(*) >= 10
