"""Small corpora for tests. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebars.llm.tables import CORPUS_TABLES
from tests.builders import make_df

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    *(
        "document",
        "row",
        "host",
        "lines",
        "kept",
        "fingerprint",
        "node",
        "component",
        "features",
        "score",
        "label",
    ),
    *(
        "probability",
        "size",
        "ticket",
        "block",
        "shard",
        "target",
        "run",
        "place",
        "words",
        "n_words",
        "chunk",
    ),
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with a sentence break roughly every ten words."""
    rng = random.Random(seed)
    words = (
        "".join("bcdfghklmn"[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )
    return " ".join(f"a{word}" + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words in `text`."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None | dict]) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0 and a single source, unless a row overrides them."""
    rows = (text if isinstance(text, dict) else {"text": text} for text in texts)
    rows_with_ids = [
        {"doc_id": doc_id, "lang": "en", "source": "a", **row}
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, CORPUS_TABLES["documents"], rows_with_ids)


EDGE_CASE_ROWS = [
    {"doc_id": 1, "text": None, "source": "a"},
    {"doc_id": 2, "text": "", "source": None},
    {"doc_id": 3, "text": " \t\n\r\x0b\x0c", "source": "b"},
    {"doc_id": 4, "text": "One", "source": "b"},
    {"doc_id": 5, "text": "ÉA b İ K 😀 é\x00x\x1cy z #*$", "source": "é"},
    {"doc_id": None, "text": generate_text(1, 40), "source": None},
    {"doc_id": None, "text": generate_text(2, 40), "source": "a"},
    {"doc_id": 6, "text": generate_text(2, 40), "source": "a"},
    {"doc_id": 7, "text": "MIT License. " + generate_text(3, 30), "source": "b"},
    {"doc_id": 7, "text": "MIT License. " + generate_text(3, 30), "source": "b"},
    {"doc_id": 7, "text": generate_text(4, 30), "source": "b"},
    {"doc_id": -(2**63), "text": generate_text(5, 30_000), "source": "a"},
    {"doc_id": 2**63 - 1, "text": "x" * 20_000, "source": "b"},
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame from `EDGE_CASE_ROWS`, with an extra column for each name in `CLASHING_NAMES`."""
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    )
