list_filter(
    list_transform(string_split(symbols, ','), lambda item: regexp_replace(item, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g')),
    lambda item: item <> ''
)
