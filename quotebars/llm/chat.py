"""Format conversations as training text with a loss mask, and parse them back into turns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotebars.llm.chat_layouts import LAYOUTS, Layout, normalize_turns


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `opening`, role, `separator`, text, `closing`.

    The loss mask selects the text of `trained_role` turns. Within a role or text, the three delimiters and the
    `reserved` tokens are escaped with a backslash after their first character, and backslashes are doubled. This
    prevents text from injecting a turn and is fully reversible.
    """

    opening: str = "<s>"
    separator: str = "[TEXT]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|im_start|>",
        "<|im_end|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        delimiters = (self.opening, self.separator, self.closing)
        if any(
            len(token) < 2 or "\\" in token for token in (*delimiters, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two characters and may hold no backslash"
            )
        suffixes = [token[i:] for token in delimiters for i in range(len(token))]
        if sum(
            token.startswith(suffix) or suffix.startswith(token)
            for token in delimiters
            for suffix in suffixes
        ) > len(delimiters):
            raise ValueError(
                "the marks of a turn may not overlap themselves or each other"
            )

    def escape(self, text: Column) -> Column:
        """Escape special tokens and backslashes in `text`."""
        token_pattern = "|".join(
            map(re.escape, (self.opening, self.separator, self.closing, *self.reserved))
        )
        return F.regexp_replace(text, rf"(?s)\\|(?={token_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns."""

        def parse_turn(segment: Column) -> Column:
            parts = F.split(
                F.substr(segment, F.lit(len(self.opening) + 1)),
                re.escape(self.separator),
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text of each loss span."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                F.substring(formatted, span["start"] + 1, span["length"])
            ),
        )


def format_chats(
    records: DataFrame,
    keys: Sequence[str] = ("conv_id",),
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return the keys, `fingerprint`, `layout`, `formatted` and `loss_spans` for each row of `records(<keys>, record)`.

    `record` is JSON in any of the `layouts`; see `normalize_turns` for details, including null and duplicate handling.
    A record that cannot be converted keeps its row with null results. Each span gives the zero-based `start` and the
    `length`, in code points, of a `trained_role` text; empty text has a zero-length span. Text is never truncated and
    no shuffle is required.
    """

    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.opening),
            template.escape(turn["role"]),
            F.lit(template.separator),
        )
        is_trained = turn["role"] == template.trained_role
        return F.struct(
            header.alias("head"),
            template.escape(turn["text"]).alias("body"),
            is_trained.alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(turn["head"])
        length = F.length(turn["body"])
        with_span = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(turn["trained"], with_span).otherwise(acc["spans"])
        return F.struct(
            (start + length + len(template.closing)).alias("end"), spans.alias("spans")
        )

    initial = F.struct(
        F.lit(0).alias("end"),
        F.array().cast("array<struct<start int, length int>>").alias("spans"),
    )
    segments = F.transform(
        "turns",
        lambda turn: F.concat(turn["head"], turn["body"], F.lit(template.closing)),
    )
    return (
        normalize_turns(records, keys, layouts)
        .withColumn("turns", F.transform("turns", render_turn))
        .withColumn("formatted", F.array_join(segments, ""))
        .withColumn(
            "loss_spans", F.aggregate("turns", initial, accumulate_spans)["spans"]
        )
        .drop("turns")
    )
