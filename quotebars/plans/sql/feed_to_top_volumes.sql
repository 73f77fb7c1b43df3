WITH quotes AS (
    SELECT upper(symbol) AS symbol, volume, fetched_at AT TIME ZONE 'UTC' AS sent, date_trunc('minute', sent) AS minute
    FROM ({{steps/checked_responses}})
    WHERE outcome = 'ok' AND volume >= 0
        AND NOT list_bool_or(
            list_transform([symbol, date, time], lambda text: regexp_full_match(text, {{steps/blank}}))
        )
),
stored AS (
    SELECT *, CAST(minute AS DATE) AS day FROM quotes WHERE minute + INTERVAL 2 MINUTE <= (SELECT max(sent) FROM quotes)
)
SELECT symbol, day, CAST(sum(volume) AS BIGINT) AS total_volume, count(DISTINCT minute) AS bars, count(*) AS quotes
FROM stored
WHERE day = (SELECT max(day) FROM stored)
GROUP BY ALL
ORDER BY total_volume DESC, symbol
LIMIT 10
