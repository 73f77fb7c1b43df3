SELECT DISTINCT watchlist_id, upper(unnest({{steps/list_items}})) AS symbol FROM watchlists
