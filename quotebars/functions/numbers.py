"""Column expressions for prices and volumes."""

from operator import add

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from quotebars.functions.text import matches

LONG_MIN = -(2**63)

_LIMB_BITS = 22
_NUMBER_PARTS = r"\A(-?)(\d++)\.?(\d*+)(?:[eE]([+-]?\d++))?\z"
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"


def is_finite(value: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def is_valid_price(price: Column) -> Column:
    """Return true if `price` is finite and positive, and therefore safe to use in returns and ratios."""
    return (price > 0) & (price < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Return `value`, or null if it is infinite or NaN."""
    return F.when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double; null if invalid. A plain cast would also accept ` 7`, `1.5d` and `NaN`."""
    return F.when(matches(text, _DECIMAL), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer; null if it is invalid, padded with whitespace or out of range."""
    return F.when(matches(text, _INTEGER), text.try_cast("bigint"))


def percent_change(start: Column, end: Column) -> Column:
    """Return the percent change from `start` to `end`, or null if `start` is 0 or the result is not finite."""
    return finite_or_null(F.try_divide(end - start, start) * 100)


def rounded_percent_change(start: Column, end: Column) -> Column:
    """Return `percent_change` rounded half to even at two decimal places. Adding 0.0 normalizes negative zero."""
    return finite_or_null(
        F.rint(F.try_divide(end - start, start) * 100 * 100) / 100 + 0.0
    )


def truncate_number(text: Column) -> Column:
    """Truncate a JSON number toward zero; null on 64-bit overflow. Operates on the string to avoid rounding errors."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PARTS, group) for group in range(1, 5)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    integer_length = (
        F.length(digits)
        - F.length(fraction)
        + F.coalesce(exponent.try_cast("double"), F.lit(0))
    )
    return (
        F.when(integer_part == "", None)
        .when((digits == "") | (integer_length <= 0), 0)
        .when(
            integer_length < 20,
            parse_integer(
                F.concat(sign, F.rpad(digits, integer_length.cast("int"), "0"))
            ),
        )
    )


def sum_volumes(volume: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum volumes per group, or over `window` if given. Returns null if all inputs are null.

    The sum wraps around on 64-bit overflow so that two extreme quotes cannot permanently block a stream. Use
    `audits.audit_volume_overflow` to find where that happened.
    """
    limb_sums = map(F.sum, _split_into_limbs(volume))
    return _combine_limb_sums(
        *(
            limb_sum if window is None else limb_sum.over(window)
            for limb_sum in limb_sums
        )
    )


def add_volumes(left: Column | str, right: Column | str) -> Column:
    """Add two volumes with the same null and overflow semantics as `sum_volumes`."""
    return F.coalesce(
        _combine_limb_sums(
            *map(add, _split_into_limbs(left), _split_into_limbs(right))
        ),
        left,
        right,
    )


def has_multiple_values(value: Column | str) -> Column:
    """Return true if a group has more than one distinct value. Unlike a variance check, this has no rounding error."""
    return F.min(value) < F.max(value)


def _split_into_limbs(value: Column | str) -> list[Column]:
    """Split a 64-bit integer into three limbs, least significant first, small enough to sum without overflow."""
    return [
        F.shiftrightunsigned(value, _LIMB_BITS * index).bitwiseAND(2**_LIMB_BITS - 1)
        for index in range(3)
    ]


def _combine_limb_sums(*limb_sums: Column) -> Column:
    """Combine per-limb sums (see `_split_into_limbs`), propagating carries and keeping the low 64 bits."""
    total = carry = F.lit(0)
    for index, limb_sum in enumerate(limb_sums):
        total = F.shiftleft(
            (limb_sum + carry).bitwiseAND(2**_LIMB_BITS - 1), _LIMB_BITS * index
        ).bitwiseOR(total)
        carry = F.shiftright(limb_sum + carry, _LIMB_BITS)
    return total
