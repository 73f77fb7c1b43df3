-- From `decoded`: the valid rows, normalised.
WITH timed AS (
    SELECT * EXCLUDE (error),
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d')
            AND regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?')
            THEN epoch_ms(TRY_CAST(date AS DATE) + CAST(time[1:12] AS TIME))
        END AS quote_ms,
        CASE WHEN regexp_full_match(fetched_at, {{steps/instant}})
            THEN epoch_ms(TRY_CAST(regexp_replace(fetched_at, '(\.\d{3})\d+', '\1') AS TIMESTAMPTZ))
        END AS fetched_ms
    FROM ({{steps/validate}})
    WHERE error IS NULL
)
SELECT * EXCLUDE (quote_ms, fetched_ms) REPLACE (
        upper(symbol) AS symbol,
        coalesce(open, 0) AS open, coalesce(high, 0) AS high, coalesce(low, 0) AS low, coalesce(close, 0) AS close,
        coalesce(volume, 0) AS volume,
        if(regexp_full_match(coalesce(source, ''), {{steps/blank}}), 'stooq', source) AS source
    ),
    coalesce(nullif(coalesce(quote_ms, fetched_ms), 0), epoch_ms(TIMESTAMP '2024-02-01')) AS event_time_ms,
    CASE
        WHEN coalesce(quote_ms, fetched_ms, 0) = 0 THEN 'now'
        WHEN quote_ms IS NOT NULL THEN 'quote'
        ELSE 'fetched_at'
    END AS time_origin
FROM timed
