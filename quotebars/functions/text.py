"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIST_ITEM = r"[^,\p{IsWhite_Space}](?:[^,]*[^,\p{IsWhite_Space}])?"


def is_blank(text: Column) -> Column:
    """Return true if `text` is null, empty or only whitespace. A non-breaking space does not count as whitespace."""
    # Fast path: this range contains no whitespace, so checking the first character is enough for most strings.
    starts_with_non_whitespace = text.between("!", "\u167f")
    return text.isNull() | ~(
        starts_with_non_whitespace | text.rlike(r"\P{javaWhitespace}")
    )


def upper(text: Column | str) -> Column:
    """Convert to uppercase using locale-independent rules. Plain `F.upper` depends on the JVM locale."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def matches(text: Column, pattern: str) -> Column:
    """Return true if `text` fully matches `pattern`. Unlike a `$` anchor, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_list(text: Column) -> Column:
    """Split a comma-separated list into trimmed, non-empty items, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(_LIST_ITEM), 0)


def fill_template(template: Column, value: Column) -> Column:
    """Replace the first `%s` in `template`, if any, with `value` verbatim."""
    position = F.instr(template, "%s")
    return F.when(position > 0, F.overlay(template, value, position, 2)).otherwise(
        template
    )


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest, a compact key for equality checks on long strings. Nulls are preserved."""
    return F.unhex(F.sha2(text, 256))
