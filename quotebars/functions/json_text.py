"""Strict JSON parsing on top of `from_json`, with tokens that preserve each value's JSON type.

For a string field, `from_json` reads `7.9` and `"7.9"` identically and converts objects to text. A *token*
distinguishes them: a string is its content prefixed with a marker, and any other value is its JSON text.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from quotebars.schemas import STRING, build_schema

# Extra field on a parsed object; non-null if the JSON is malformed or a value does not match the schema.
CORRUPT_RECORD_COLUMN = "_flaw"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
_MARKER = "~"
_WHITESPACE = r"[ \t\r\n]*+"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_UP_TO_NEXT_NUMBER = (
    rf'(?:[^":]++|"{_STRING_BODY}"|:(?!{_WHITESPACE}-?\d))*+:{_WHITESPACE}'
)


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse the leading JSON object in `text` as `schema` plus `CORRUPT_RECORD_COLUMN`, ignoring trailing content."""
    return F.from_json(
        text,
        build_schema(schema, **{CORRUPT_RECORD_COLUMN: STRING}),
        _STRICT_JSON_OPTIONS,
    )


def starts_with_object(text: Column) -> Column:
    """Return true if `text` starts with an opening brace, ignoring leading whitespace."""
    return text.startswith("{") | text.rlike(rf"\A{_WHITESPACE}\{{")


def starts_with_null(text: Column) -> Column:
    """Return true if the first JSON value in `text` is `null`."""
    return text.rlike(rf"\A{_WHITESPACE}null(?!\p{{javaJavaIdentifierPart}})")


def has_no_trailing_content(text: Column) -> Column:
    """Return true if only whitespace follows the leading JSON object, which must be well-formed."""

    def wrapped_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    ends_at_first_brace = F.octet_length(
        F.substring_index(text, "}", 1)
    ) + 1 == F.octet_length(text)
    is_single_value = wrapped_array_length("]").eqNullSafe(1) & wrapped_array_length(
        ",0]"
    ).eqNullSafe(2)
    return ends_at_first_brace | is_single_value


def may_be_non_string(value: Column) -> Column:
    """Return true if a parsed string field could have been a JSON number, boolean, array or object."""
    return value.rlike(r'\A(?:[\[{"]|(?:true|false|-?\d++(?:\.[\dE-]++)?)\z)')


def may_have_nested_value(text: Column, field_names: Sequence[str]) -> Column:
    """Return true if any of `field_names` could hold an array or object, allowing for Unicode-escaped keys."""
    may_be_nested = text.contains("[") | F.ltrim(text, F.lit("{")).contains("{")
    key_pattern = "|".join([*map(re.escape, field_names), r"\\u00\w++"])
    return may_be_nested & text.rlike(
        rf'(?:{key_pattern})"{_WHITESPACE}:{_WHITESPACE}[\[{{]'
    )


def parse_members(text: Column) -> Column:
    """Parse the leading JSON object in `text` into `(name, token)` structs, preserving order and duplicate keys.

    A JSON `null` yields a null token. Returns null if `text` does not start with a well-formed object.
    """
    is_well_formed = (
        starts_with_object(text)
        & parse_object(text, build_schema(_=STRING))[CORRUPT_RECORD_COLUMN].isNull()
    )
    marked_json = F.regexp_replace(text, rf'(?s)"({_STRING_BODY}"?)', f'"{_MARKER}$1')
    quoted_json = F.regexp_replace(
        marked_json, rf"(?s)\G({_UP_TO_NEXT_NUMBER})({_NUMBER})", '$1"$2"'
    )
    entries = F.map_entries(
        F.from_json(
            F.when(is_well_formed, quoted_json),
            MapType(STRING, STRING),
            _STRICT_JSON_OPTIONS,
        )
    )
    return F.transform(
        entries,
        lambda entry: F.struct(
            string_content(entry.key).alias("name"), entry.value.alias("token")
        ),
    )


def kind(value: Column) -> Column:
    """Return the JSON type of a token: `null`, `string`, `array`, `object`, `boolean` or `number`."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_MARKER), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def string_content(value: Column) -> Column:
    """Return the content of a string token, or null for any other JSON type."""
    return F.when(value.startswith(_MARKER), F.substr(value, F.lit(2)))


def is_container(value: Column) -> Column:
    """Return true if the token is an array or an object."""
    return value.startswith("[") | value.startswith("{")


def to_json_object(*fields: Column | str) -> Column:
    """Serialize `fields` as a JSON object, omitting nulls. Infinities become the strings `Infinity` and `-Infinity`."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
