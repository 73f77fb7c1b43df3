WITH requests AS (
    SELECT watchlist_id, url_template, unnest(items) AS symbol, generate_subscripts(items, 1) AS position
    FROM (SELECT *, {{steps/list_items}} AS items FROM watchlists WHERE poll_interval_ms > 0)
),
answers AS (
    SELECT symbol, response_id, status, body
    FROM feed_responses
    QUALIFY response_id = max(response_id) OVER (PARTITION BY symbol)
)
SELECT watchlist_id, CAST(position AS INTEGER) AS position, symbol,
    regexp_replace(url_template, '%s', replace(symbol, '\', '\\')) AS url,
    response_id, status, body, coalesce(status BETWEEN 200 AND 299, false) AS answered
FROM requests LEFT JOIN answers USING (symbol)
