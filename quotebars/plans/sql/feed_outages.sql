WITH ordered AS (
    SELECT *, coalesce(status NOT BETWEEN 200 AND 299, true) AS failed,
        count(*) FILTER (status BETWEEN 200 AND 299) OVER history AS successes,
        lead(fetched_at) OVER history AS next_at
    FROM feed_responses
    WINDOW history AS (PARTITION BY watchlist_id, symbol ORDER BY fetched_at, response_id)
)
SELECT watchlist_id, symbol, first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
    min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures,
    last(next_at ORDER BY fetched_at, response_id) AS recovered_at
FROM ordered
WHERE failed
GROUP BY watchlist_id, symbol, successes
HAVING count(*) >= 3
