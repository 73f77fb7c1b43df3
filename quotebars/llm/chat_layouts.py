"""Normalize chat records with mixed JSON layouts into a common turn schema.

A record's fingerprint is the hash of its nested field paths. Each fingerprint is matched once against a list of
declarative layouts, and the matching layout specifies the role and text fields. To support another dataset, add a
`Layout`.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from quotebars.llm.text import apply_text_udf
from quotebars.operators.columns import with_columns_evaluated_once


@dataclass(frozen=True)
class Turn:
    """A single `role` turn built from the fields at `paths`, joined by a blank line. Omitted if all are null."""

    role: str
    paths: tuple[str, ...]
    required: bool = True

    def required_paths(self) -> set[str]:
        """Return the field paths that a record must contain to match."""
        return {self.paths[0]} if self.required else set()

    def turns(self, record: Column) -> Column:
        """Extract the turn as an array of zero or one elements."""
        texts = F.array_compact(
            F.array(*[_extract_text(record, path) for path in self.paths])
        )
        turn = _build_turn(
            F.lit(self.role), F.array_join(F.array_remove(texts, ""), "\n\n")
        )
        return F.array_compact(F.array(F.when(F.size(texts) > 0, turn)))


@dataclass(frozen=True)
class Messages:
    """One turn per element of the array at `path`. Roles are mapped through `aliases`; unmapped roles are unchanged."""

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        """Return the field paths that a record must contain to match."""
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}

    def turns(self, record: Column) -> Column:
        """Extract the turns as an array."""

        def parse_message(message: Column) -> Column:
            role = F.try_variant_get(message, f"$.{self.role}", "string")
            mapped_roles = [
                F.when(role == alias, name) for alias, name in self.aliases.items()
            ]
            return _build_turn(
                F.coalesce(*mapped_roles, role), _extract_text(message, self.text)
            )

        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", "array<variant>"), parse_message
        )


@dataclass(frozen=True)
class Layout:
    """A named conversation format, defined by an ordered list of turn sources."""

    name: str
    parts: tuple[Turn | Messages, ...]


_SYSTEM_TURN = Turn("system", ("system",), required=False)

LAYOUTS = (
    Layout("messages", (_SYSTEM_TURN, Messages("messages", "role", "content"))),
    Layout(
        "speakers",
        (
            _SYSTEM_TURN,
            Messages(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    Layout(
        "dialog",
        (
            Messages(
                "dialog.turns",
                "author.role",
                "text",
                {"prompter": "user", "bot": "assistant"},
            ),
        ),
    ),
    Layout(
        "split-messages",
        (
            Messages("prompt", "role", "content"),
            Messages("completion", "role", "content"),
        ),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
    ),
    Layout(
        "context",
        (
            _SYSTEM_TURN,
            Turn("user", ("instruction", "context")),
            Turn("assistant", ("response",)),
        ),
    ),
    Layout(
        "prompt",
        (_SYSTEM_TURN, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
    ),
    Layout(
        "question",
        (_SYSTEM_TURN, Turn("user", ("question",)), Turn("assistant", ("answer",))),
    ),
)

_FINGERPRINT_CACHE_SIZE = 100_000


def normalize_turns(
    records: DataFrame, keys: Sequence[str], layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the keys, `fingerprint`, `layout` and `turns` (role, text) for each row of `records(<keys>, record)`.

    Each JSON `record` uses the first layout whose required paths it contains. Text may also be an array of parts, each
    with a `text` field. A null role or text in a message array becomes an empty string. Null, malformed and unmatched
    records keep their rows, with null layout and turns; group them by fingerprint to find missing layouts. Rows are
    converted independently, duplicates are preserved, and other columns are ignored.
    """
    layout_requirements = [
        (layout.name, set().union(*(part.required_paths() for part in layout.parts)))
        for layout in layouts
    ]
    layout_cache: dict[str, str | None] = {}

    def detect_layout(record: str) -> tuple[str, str | None]:
        paths = field_paths(record)
        fingerprint = xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            if len(layout_cache) >= _FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()
            layout_cache[fingerprint] = next(
                (name for name, required in layout_requirements if required <= paths),
                None,
            )
        return fingerprint, layout_cache[fingerprint]

    detected_schema = apply_text_udf(
        detect_layout, "fingerprint string, layout string", "record"
    )
    df = records.select(F.struct(*keys).alias("keys"), "record")
    df = with_columns_evaluated_once(
        df, {"schema": detected_schema, "record": F.try_parse_json("record")}
    )
    layout_name = F.when(F.col("record").isNotNull(), F.col("schema.layout"))
    turns_per_layout = [
        F.when(
            layout_name == layout.name,
            F.concat(*[part.turns(F.col("record")) for part in layout.parts]),
        )
        for layout in layouts
    ]
    turns = F.coalesce(*turns_per_layout)
    return df.select(
        "keys.*",
        "schema.fingerprint",
        layout_name.alias("layout"),
        turns.alias("turns"),
    )


def field_paths(record: str) -> set[str]:
    """Return all field paths at any depth, such as `messages[].role`, or an empty set for malformed JSON."""
    try:
        return {
            path.removeprefix(".")
            for path in _iter_nested_paths(json.loads(record), "")
        }
    except (ValueError, RecursionError):
        return set()


def _iter_nested_paths(value: object, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            yield f"{path}.{name}"
            yield from _iter_nested_paths(child, f"{path}.{name}")
    elif isinstance(value, list):
        for child in value:
            yield from _iter_nested_paths(child, f"{path}[]")


def _extract_text(value: Column, path: str) -> Column:
    parts = F.try_variant_get(value, f"$.{path}", "array<struct<text: string>>")
    return F.coalesce(
        F.array_join(parts["text"], "\n"),
        F.try_variant_get(value, f"$.{path}", "string"),
    )


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
