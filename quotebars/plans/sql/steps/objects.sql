-- From `messages`: every row with its first `object`, and that one's `names` and `members`, last first.
-- The first JSON object is the shortest valid prefix that ends in a brace.
SELECT *, string_split(raw, '}') AS pieces,
    list_filter(
        list_transform(range(1, len(pieces)), lambda n: array_to_string(pieces[1:n], '}') || '}'),
        lambda prefix: regexp_matches(prefix, '^[ \t\r\n]*\{') AND json_valid(prefix)
    )[1] AS candidate,
    -- DuckDB forgives bare NaN, bare infinity and trailing commas.
    CASE WHEN NOT regexp_matches(regexp_replace(candidate, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
        THEN candidate END AS object,
    list_reverse(json_keys(object)) AS names,
    list_reverse(json_extract(object, '$.*')) AS members
FROM messages
