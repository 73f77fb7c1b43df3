SELECT topic, topic_partition, topic_offset, record_ts,
    CASE
        WHEN msg_value IS NULL THEN 'no_value'
        WHEN text IS NULL THEN 'not_utf8'
        WHEN object IS NULL THEN 'not_a_json_object'
        ELSE 'missing_field'
    END AS flaw
FROM ({{steps/routed_records}})
WHERE NOT loadable
