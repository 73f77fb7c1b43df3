WITH lines AS (
    SELECT *, regexp_extract(
        regexp_replace(replace(if(status BETWEEN 200 AND 299, body, NULL), e'\r\n', e'\n'), '\r$', ''),
        replace('^\n*(CELL(?:,CELL)*)\n+(CELL(?:,CELL)*)(?:\n|$)', 'CELL', '(?:"(?:[^"]|"")*"|[^",\n]*)'),
        ['header', 'first_row']
    ) AS line
    FROM feed_responses
),
split AS (
    SELECT *, list_transform([line.header, line.first_row], lambda text: list_reverse(list_transform(
        regexp_extract_all(nullif(text, '') || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
    ))) AS cells,
    list_transform(['Open', 'High', 'Low', 'Close', 'Volume', 'Date', 'Time'],
        lambda name: if(len(cells[1]) = len(cells[2]), cells[2][list_position(cells[1], name)], NULL)) AS found,
    list_transform(found[1:4], lambda cell: CASE
        WHEN regexp_full_match(cell, {{steps/decimal}}) AND isfinite(TRY_CAST(cell AS DOUBLE))
        THEN TRY_CAST(cell AS DOUBLE)
    END) AS prices
    FROM lines
)
SELECT response_id, watchlist_id, symbol, fetched_at, status,
    coalesce(found[6], '') AS date, coalesce(found[7], '') AS time,
    prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close,
    CASE WHEN regexp_full_match(found[5], '[+-]?\d+') THEN TRY_CAST(found[5] AS BIGINT) END AS volume,
    CASE
        WHEN status IS NULL THEN 'no_response'
        WHEN status NOT BETWEEN 200 AND 299 THEN 'bad_status'
        WHEN coalesce(len(cells[1]) <> len(cells[2]), true) THEN 'bad_body'
        WHEN open IS NULL THEN 'bad_open'
        WHEN high IS NULL THEN 'bad_high'
        WHEN low IS NULL THEN 'bad_low'
        WHEN close IS NULL THEN 'bad_close'
        WHEN volume IS NULL THEN 'bad_volume'
        ELSE 'ok'
    END AS outcome
FROM split
