-- From `quotes`, which have a `clock`: each row once per grain, with its window.
SELECT quotes.*, window_label,
    time_bucket(size, clock AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
    window_start + size AS window_end,
    window_end + grace AS closes_at
FROM quotes, (
    VALUES ('1m', INTERVAL 1 MINUTE, INTERVAL 1 MINUTE), ('1d', INTERVAL 24 HOUR, INTERVAL 5 MINUTE)
) AS grains (window_label, size, grace)
