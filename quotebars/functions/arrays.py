"""Column expressions for arrays."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal as a single expression; `F.lit` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), ArrayType(element_type))


def densify(entries: Column, start: Column, fill_value: Column) -> Column:
    """Expand sorted `(position, value)` entries into a dense array from `start`, filling gaps with `fill_value`."""

    def pad_entry(entry: Column, index: Column) -> Column:
        gap_start = F.coalesce(F.get(entries, index - 1)["position"] + 1, start)
        return F.array_append(
            F.array_repeat(fill_value, entry["position"] - gap_start), entry["value"]
        )

    return F.flatten(F.transform(entries, pad_entry))
