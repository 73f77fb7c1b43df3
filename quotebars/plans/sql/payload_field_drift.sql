WITH messages AS (FROM quote_messages),
objects AS (
    SELECT seq, CAST(record_ts AS DATE) AS day, names, members, count(*) OVER (PARTITION BY day) AS total
    FROM ({{steps/objects}})
    WHERE object IS NOT NULL
),
fields AS (
    SELECT seq, day, total, field, json_type(members[list_position(names, field)]) AS kind
    FROM (SELECT *, unnest(list_distinct(names)) AS field FROM objects)
),
counts AS (
    SELECT day, field,
        CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE coalesce(lower(kind), 'null') END AS json_type,
        count(*) AS messages, min(seq) AS first_seq, count(*) / min(total) AS share
    FROM fields
    GROUP BY ALL
)
SELECT *, field IN ('symbol', 'date', 'time', 'open', 'high', 'low', 'close', 'volume', 'source', 'fetched_at') AS known,
    day = min(day) OVER (PARTITION BY field, json_type) AS is_new
FROM counts
