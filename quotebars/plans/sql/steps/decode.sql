-- From `messages`: every row with `decode_error` and the quote columns.
WITH objects AS ({{steps/objects}}),
fields AS (
    SELECT *,
        list_transform(['symbol', 'date', 'time', 'source', 'fetched_at'],
            lambda name: coalesce(members[list_position(names, name)], 'null')) AS texts,
        list_transform(
            list_transform(['open', 'high', 'low', 'close'], lambda name: members[list_position(names, name)] ->> '$'),
            lambda price: CASE
                WHEN coalesce(price, '') = '' THEN 0
                WHEN price IN ('NaN', 'Infinity', '-Infinity') OR regexp_full_match(price, {{steps/decimal}})
                    THEN TRY_CAST(price AS DOUBLE)
            END) AS prices,
        members[list_position(names, 'volume')] AS size,
        CASE
            WHEN coalesce(size ->> '$', '') = '' THEN 0
            WHEN regexp_full_match(size ->> '$', '[+-]?\d+') THEN TRY_CAST(size ->> '$' AS BIGINT)
            WHEN json_type(size) = 'DOUBLE' THEN TRY_CAST(trunc(CAST(size AS DOUBLE)) AS BIGINT)
        END AS whole_size,
        CASE
            WHEN regexp_full_match(coalesce(raw, ''), {{steps/blank}}) THEN 'empty_payload'
            WHEN regexp_matches(raw, '^[ \t\r\n]*null\b') THEN 'null_quote'
            WHEN object IS NULL OR list_count(prices) < 4 OR whole_size IS NULL
                OR list_has_any(list_transform(texts, lambda value: json_type(value)), ['OBJECT', 'ARRAY'])
                THEN 'parse_error'
        END AS decode_error
    FROM objects
)
SELECT * EXCLUDE (pieces, candidate, object, names, members, texts, prices, size, whole_size),
    unnest(CASE WHEN decode_error IS NULL THEN {
        'symbol': texts[1] ->> '$', 'date': texts[2] ->> '$', 'time': texts[3] ->> '$',
        'open': prices[1], 'high': prices[2], 'low': prices[3], 'close': prices[4], 'volume': whole_size,
        'source': texts[4] ->> '$', 'fetched_at': texts[5] ->> '$'
    } END)
FROM fields
