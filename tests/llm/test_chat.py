"""Tests for chat layout normalization and template round trips. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from quotebars.llm.chat import ChatTemplate, format_chats
from quotebars.llm.chat_layouts import Layout, Turn, normalize_turns, field_paths
from tests.builders import make_df
from tests.compare import collect_rows

EXCHANGE = [("user", "Q"), ("assistant", "A")]


def records(spark, values):
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    rows = [
        {"conv_id": n, "record": text, "turns": "extra", "schema": "extra"}
        for n, text in enumerate(texts)
    ]
    return make_df(
        spark, "conv_id bigint, record string, turns string, schema string", rows
    )


def build_messages(turns):
    return [{"role": role, "content": text} for role, text in turns]


def collect_conversations(df):
    return [
        (row.layout, row.turns and list(map(tuple, row.turns)))
        for row in df.orderBy("conv_id").collect()
    ]


def test_normalizes_every_layout_to_canonical_turns(spark):
    speakers = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    authors = [
        {"author": {"role": "prompter"}, "text": "Q"},
        {"author": {"role": "bot"}, "text": "A"},
    ]
    parts = [
        {"type": "text", "text": "a"},
        {"type": "image"},
        {"type": "text", "text": "b"},
    ]
    cases = [
        ({"messages": build_messages(EXCHANGE), "id": 3}, "messages", EXCHANGE),
        (
            {"conversations": speakers, "system": "S"},
            "speakers",
            [("system", "S"), *EXCHANGE],
        ),
        ({"dialog": {"turns": authors}}, "dialog", EXCHANGE),
        (
            {
                "prompt": build_messages(EXCHANGE[:1]),
                "completion": build_messages(EXCHANGE[1:]),
            },
            "split-messages",
            EXCHANGE,
        ),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
        (
            {"instruction": "Q", "context": "C", "response": "A"},
            "context",
            [("user", "Q\n\nC"), EXCHANGE[1]],
        ),
        (
            {"prompt": "", "completion": "A", "system": None},
            "prompt",
            [("user", ""), EXCHANGE[1]],
        ),
        (
            {"question": "Q", "answer": 42},
            "question",
            [EXCHANGE[0], ("assistant", "42")],
        ),
        (
            {"messages": build_messages([("user", parts), (None, None)])},
            "messages",
            [("user", "a\nb"), ("", "")],
        ),
        *[
            (invalid_record, None, None)
            for invalid_record in ({"title": "Q"}, '{"prompt": "cut', "[1]", "", None)
        ],
    ]
    normalized_df = normalize_turns(
        records(spark, [record for record, *_ in cases]), ["conv_id"]
    )
    assert collect_conversations(normalized_df) == [
        (layout, turns) for _, layout, turns in cases
    ]


def test_fingerprint_depends_only_on_field_paths(spark):
    assert field_paths('{"a": [{"b": {"c": 1}}, {"d": null}]}') == {
        "a",
        "a[].b",
        "a[].b.c",
        "a[].d",
    }
    df = records(
        spark,
        [
            {"q": "1", "a": {"best": "2"}},
            {"a": {"best": "A"}, "q": "Q"},
            {"q": "1", "a": "2"},
        ],
    )
    custom_layout = Layout(
        "own", (Turn("user", ("q",)), Turn("assistant", ("a.best",)))
    )
    normalized_df = normalize_turns(df, ["conv_id"], [custom_layout]).orderBy("conv_id")
    first, second, third = collect_rows(normalized_df, "fingerprint")
    assert first == second != third
    assert collect_conversations(normalized_df)[1:] == [("own", EXCHANGE), (None, None)]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ())],
)
def test_round_trip_preserves_adversarial_text(spark, template):
    delimiters = (template.opening, template.separator, template.closing)
    fragments = [
        *delimiters,
        *template.reserved,
        "<",
        "[",
        "/s>",
        "\\",
        "\\\\",
        "$1",
        "\n",
        "😀",
        "é",
        "\x00",
        " ",
        "<\\/s>",
    ]
    rng = random.Random(1)

    def random_text(fragment_limit):
        return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))

    chats = [
        [
            (rng.choice(("user", "assistant", random_text(3))), random_text(9))
            for _ in range(1 + n % 6)
        ]
        for n in range(150)
    ]
    chats += [chats[0], [("assistant", "long " * 200_000)], EXCHANGE * 300]
    formatted_df = format_chats(
        records(spark, [{"messages": build_messages(chat)} for chat in chats]),
        template=template,
    )
    text = F.col("formatted")
    spans = F.col("loss_spans")
    rows = formatted_df.select(
        "conv_id", text, template.parse(text), template.loss_texts(text, spans)
    ).collect()
    assert len(rows) == len(chats)
    for conv_id, formatted_text, turns, loss_texts in rows:
        assert list(map(tuple, turns)) == chats[conv_id]
        assert loss_texts == [
            content for role, content in chats[conv_id] if role == "assistant"
        ]
        assert [formatted_text.count(delimiter) for delimiter in delimiters] == [
            len(turns)
        ] * 3
        assert not any(token in formatted_text for token in template.reserved)


def test_output_format_for_valid_invalid_and_empty_input(spark):
    formatted_df = format_chats(
        records(spark, [{"prompt": "Q", "completion": "</s>"}, None])
    ).orderBy("conv_id")
    assert collect_rows(formatted_df, "formatted", "loss_spans") == [
        (
            "<s>user[TEXT]Q</s><s>assistant[TEXT]<\\/s></s>",
            [{"start": 36, "length": 5}],
        ),
        (None, None),
    ]
    assert format_chats(records(spark, [])).count() == 0


@pytest.mark.parametrize(
    "marks", [("<s>", "\n", "</s>"), ("<s>", "::", "</s>"), ("<s>", "[\\]", "</s>")]
)
def test_rejects_template_that_cannot_round_trip(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks)
