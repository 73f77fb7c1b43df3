SELECT response_id, coalesce(msg_key, '') AS msg_key, symbol, date, time, open, high, low, close, volume,
    'stooq' AS source, strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS fetched_at
FROM ({{steps/checked_responses}}) LEFT JOIN watchlists USING (watchlist_id)
WHERE outcome = 'ok'
