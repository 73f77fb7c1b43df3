-- From `totals`: the rows with a rank of 10 or better.
SELECT day, symbol, total_volume, pct_change,
    CAST(row_number() OVER (PARTITION BY day ORDER BY total_volume DESC, symbol) AS INTEGER) AS volume_rank,
    CAST(row_number() OVER (PARTITION BY day ORDER BY pct_change DESC NULLS LAST, symbol) AS INTEGER) AS mover_rank
FROM (SELECT *, {{steps/pct_change}} AS pct_change FROM totals)
QUALIFY volume_rank <= 10 OR mover_rank <= 10
