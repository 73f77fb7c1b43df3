"""JSON payloads to typed columns and back. No payload can fail a job."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from quotebars.functions import json_text
from quotebars.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    is_container,
    string_content,
)
from quotebars.functions.numbers import parse_decimal, parse_integer, truncate_number
from quotebars.functions.text import is_blank
from quotebars.functions.times import format_instant, parse_instant
from quotebars.operators.columns import with_columns_evaluated_once
from quotebars.schemas import (
    DOUBLE,
    TIMESTAMP,
    LONG,
    QUOTE_SCHEMA,
    STRING,
    build_schema,
)

# For each column type, how to read a token as it; null means that the token does not fit.
FieldParsers = Mapping[DataType, Callable[[Column], Column]]


def encode(schema: StructType) -> Column:
    """The columns of `schema` as a JSON payload: instants as ISO text, null fields left out."""
    fields = [
        format_instant(f.name).alias(f.name) if f.dataType == TIMESTAMP else f.name
        for f in schema
    ]
    return json_text.to_json_object(*fields)


def decode_quotes(messages: DataFrame) -> DataFrame:
    """Add the quote in `raw` to every message, or an `error` and null quote columns.

    The errors are `empty_payload`, `null_quote` and `parse_error`. The JSON must be strict, but senders
    are forgiven much else: trailing text, unknown and repeated fields, quoted numbers, numbers for
    text and fractional volumes. Absent, null and empty numbers are 0. Of a repeated field the last
    value counts, but every one must fit.
    """
    raw = F.col("raw")
    parsed = _parse_json_object(messages, raw, QUOTE_SCHEMA, _LENIENT_PARSERS)
    decoded = F.col("_object.well_formed") & ~F.col("_object.misfit")
    error = (
        F.when(decoded, None)
        .when(is_blank(raw), "empty_payload")
        .when(json_text.starts_with_null(raw), "null_quote")
        .otherwise("parse_error")
    )
    columns = {"error": error}
    for field in QUOTE_SCHEMA:
        value = F.col(f"_object.{field.name}")
        columns[field.name] = F.when(
            decoded, value if field.dataType == STRING else F.coalesce(value, F.lit(0))
        )
    return with_columns_evaluated_once(parsed, columns).drop("_object")


def decode_records(rows: DataFrame, payload: Column, schema: StructType) -> DataFrame:
    """Add the columns of `schema` from payloads written by `encode`, and whether each is `well_formed`.

    A payload must be one object and no more. Nothing is coerced: a field that is absent or of the wrong
    kind is null, and the others are kept.
    """
    wire = build_schema(
        **{
            field.name: STRING if field.dataType == TIMESTAMP else field.dataType
            for field in schema
        }
    )
    whole = F.col("_object.well_formed") & json_text.has_no_trailing_content(
        F.col("_text")
    )
    parsed = _parse_json_object(
        rows.withColumn("_text", payload), F.col("_text"), wire, _STRICT_PARSERS
    )
    well_formed = F.col("well_formed")
    columns = {"well_formed": well_formed}
    for field in schema:
        value = F.col(f"_object.{field.name}")
        columns[field.name] = F.when(
            well_formed, parse_instant(value) if field.dataType == TIMESTAMP else value
        )
    return with_columns_evaluated_once(
        parsed.withColumn("well_formed", whole), columns
    ).drop("_text", "_object")


def _parse_json_object(
    rows: DataFrame, text: Column, schema: StructType, readers: FieldParsers
) -> DataFrame:
    """Add `_object`: the fields of `schema`, `well_formed`, and whether any value was a `misfit`.

    A regular payload is parsed once, straight into its types. Only the few that this parse stumbles
    over, or may have misread, are parsed again as tokens and put through `readers`.
    """
    typed, names = F.col("_typed"), schema.names
    texts = [field.name for field in schema if field.dataType == STRING]

    def as_object(
        well_formed: Column, misfit: Column, values: Sequence[Column]
    ) -> Column:
        fields = [value.alias(name) for name, value in zip(names, values, strict=True)]
        return F.struct(
            well_formed.alias("well_formed"), misfit.alias("misfit"), *fields
        )

    def read(member: Column) -> Column:
        name, token = member["name"], member["token"]
        readings = [
            F.when(
                name.isin([own.name for own in schema if own.dataType == kind]),
                fit(token),
            ).alias(kind.typeName())
            for kind, fit in readers.items()
        ]
        return F.struct(name.alias("name"), token.isNull().alias("absent"), *readings)

    def fits(member: Column) -> Column:
        return reduce(
            or_,
            [member[kind.typeName()].isNotNull() for kind in readers],
            member["absent"],
        )

    def from_members(last_first: Column) -> Column:
        places = [
            (F.array_position(last_first["name"], name) - 1).cast("int")
            for name in names
        ]
        values = [
            F.get(last_first, at)[field.dataType.typeName()]
            for field, at in zip(schema, places, strict=True)
        ]
        return as_object(last_first.isNotNull(), ~F.forall(last_first, fits), values)

    regular = as_object(
        typed.isNotNull(), F.lit(False), [typed[name] for name in names]
    )
    doubts = [
        typed[CORRUPT_RECORD_COLUMN].isNotNull(),
        json_text.may_have_nested_value(text, texts),
    ]
    doubts += [json_text.may_be_non_string(typed[name]) for name in texts]
    known = F.filter(
        json_text.parse_members(text), lambda member: member["name"].isin(names)
    )
    # Inside a lambda the rare path is interpreted. Compiled, it would make the generated method for
    # every row too long for the JVM to optimise.
    reread = F.transform(F.array(F.reverse(F.transform(known, read))), from_members)[0]
    return (
        rows.withColumn(
            "_typed",
            json_text.parse_object(
                F.when(json_text.starts_with_object(text), text), schema
            ),
        )
        .withColumn("_object", F.when(reduce(or_, doubts), reread).otherwise(regular))
        .drop("_typed")
    )


def _coerce_string(token: Column) -> Column:
    return F.coalesce(string_content(token), F.when(~is_container(token), token))


def _coerce_price(token: Column) -> Column:
    quoted = string_content(token)
    return (
        F.when(quoted == "", 0.0)
        .when(quoted.isin("NaN", "Infinity", "-Infinity"), quoted.try_cast("double"))
        .otherwise(parse_decimal(F.coalesce(quoted, token)))
    )


def _coerce_volume(token: Column) -> Column:
    quoted = string_content(token)
    return (
        F.when(quoted == "", 0)
        .when(quoted.isNotNull(), parse_integer(quoted))
        .otherwise(truncate_number(token))
    )


def _parse_number_or_infinity(token: Column) -> Column:
    quoted = string_content(token)
    return F.when(
        quoted.isin("Infinity", "-Infinity"), quoted.try_cast("double")
    ).otherwise(parse_decimal(token))


_LENIENT_PARSERS: FieldParsers = {
    STRING: _coerce_string,
    DOUBLE: _coerce_price,
    LONG: _coerce_volume,
}
_STRICT_PARSERS: FieldParsers = {
    STRING: string_content,
    DOUBLE: _parse_number_or_infinity,
    LONG: parse_integer,
}
