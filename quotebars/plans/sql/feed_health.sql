SELECT *, responses / sum(responses) OVER (PARTITION BY symbol, day) AS share
FROM (
    SELECT upper(symbol) AS symbol, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, outcome, count(*) AS responses
    FROM ({{steps/checked_responses}})
    GROUP BY ALL
)
