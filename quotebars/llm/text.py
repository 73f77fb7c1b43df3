"""Word and n-gram hashing, batching, and Arrow UDF helpers for text columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

Item = TypeVar("Item")

# 2^64 divided by the golden ratio: an odd multiplier that mixes every bit into the higher bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def apply_text_udf(
    func: Callable[[str], object], return_type: str, text: Column | str
) -> Column:
    """Apply `func` to each text as an Arrow UDF of SQL type `return_type`, treating nulls as empty strings."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py() or "") for value in texts], arrow_type)

    return F.arrow_udf(apply_to_batch, return_type)(text)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of `batches`, converting small slices to avoid holding a second copy of a batch in memory."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns),
                strict=True
            )


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches `target_size`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashed_words: np.ndarray, n: int) -> np.ndarray:
    """Return a hash of each n-gram by combining `n` consecutive word hashes."""
    ngram_count = max(len(hashed_words) - n + 1, 0)
    hashes = hashed_words[:ngram_count]
    for offset in range(1, n):
        hashes = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER + hashed_words[
            offset : offset + ngram_count
        ]
    return hashes
