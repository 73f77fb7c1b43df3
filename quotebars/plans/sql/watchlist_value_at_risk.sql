WITH portfolios AS (
    SELECT watchlist_id, day, count(*) AS members, avg(daily_return) AS portfolio_return
    FROM ({{steps/watched}}) JOIN ({{steps/returns}}) USING (symbol)
    GROUP BY ALL
),
histories AS (
    SELECT *, list(portfolio_return) OVER earlier AS history, list_sort(history)[:(len(history) + 19) // 20] AS tail
    FROM portfolios
    WINDOW earlier AS (PARTITION BY watchlist_id ORDER BY day ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
)
SELECT watchlist_id, day, members, portfolio_return, CAST(len(history) AS INTEGER) AS history_days,
    -tail[-1] AS value_at_risk, -list_avg(tail) AS expected_shortfall, portfolio_return < tail[-1] AS breached
FROM histories
WHERE len(history) >= 20
