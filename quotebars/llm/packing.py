"""Order-preserving packing of documents into training sequences.

Token ids are concatenated into one stream, so the only choice is where to cut it. Dynamic programming finds the cuts
that minimize padding plus penalties for cutting inside a document. A sequence's padding is linear in its start, so
the best feasible start is a sliding-window minimum, which a monotonic queue provides in amortized constant time.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebars.llm.runs import KeyRanges
from quotebars.llm.text import batch_by_size, iter_rows
from quotebars.llm.tokens import SENTENCE_END, distribute_encoder

DOCS_PER_RUN = 4096

_FALLBACK_CUTS_PER_SEQUENCE = 32
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, padded_length bigint, ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length settings and penalties for cutting inside a document, measured in padding tokens.

    A sequence is padded to `max_tokens` unless its length is a power of two. Cuts are planned in batches of about
    `horizon_tokens`, which bounds task memory at the cost of one partially filled sequence per batch.
    """

    end_id: int
    max_tokens: int = 4096
    sentence_cut_penalty: int = 32
    mid_sentence_penalty: int = 128
    horizon_tokens: int = 4_000_000


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    config: PackingConfig,
    order_by: str | None = "doc_id",
    docs_per_run: int = DOCS_PER_RUN,
) -> DataFrame:
    """Tokenize and pack `docs(doc_id, text)`, returning one row per document piece in a sequence.

    A document is its token ids followed by `end_id`, `doc_tokens` in total, and each token is in exactly one piece. A
    piece holds `length` tokens from `start`, as little-endian 32-bit `ids`, at `offset` in sequence `sequence_id`.
    Sequence ids increase, with gaps, in the order of the integer column `order_by`: nulls first, ties broken by text.
    With `order_by=None`, rows are packed in their existing partition order without a shuffle. The tokenizer file is
    read on the driver and sent to the executors.

    A null or empty text yields only `end_id`. Texts of any length are cut as often as needed, mid-sentence only if the
    sentence is long. Duplicate rows are each packed, null ids are preserved, and other columns are ignored.
    """
    columns = [
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).alias("text"),
    ]
    if order_by is None:
        ordered = docs.select(*columns)
    else:
        keyed = docs.select(F.col(order_by).alias("place"), *columns)
        ranges = KeyRanges.of(keyed, "place", docs_per_run)
        partitioned = ranges.numbered(keyed).repartitionById(ranges.count, "run")
        ordered = partitioned.sortWithinPartitions("place", "text", "doc_id")
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = get_encoder().encode
        encoded = ((doc_id, encode(text)) for doc_id, text in iter_rows(batches))
        return _pack_run(encoded, TaskContext.get().partitionId() << 32, config)

    return ordered.select("doc_id", "text").mapInArrow(pack_partition, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with its `length`, padded `ids`, and the start `offsets` of its pieces."""
    grouped = pieces.groupBy("sequence_id", "padded_length").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids,
        (4 * F.col("padded_length")).cast("int"),
        F.lit(pad_id.to_bytes(4, "little")),
    )
    return grouped.select(
        "sequence_id",
        "length",
        padded.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_tokens: int
) -> list[int]:
    """Choose cuts from ascending `positions`, including the first and last, to minimize padding plus penalties.

    Adjacent positions must be at most `max_tokens` apart. Ties are broken by putting fuller sequences first.
    """
    previous = [0] * len(positions)
    # Monotonic queue of feasible starts as (cumulative cost + position, position, index), ascending in the first two.
    starts = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while starts[0][1] < position - max_tokens:
            starts.popleft()
        best_cost, _, previous[index] = starts[0]
        cost = best_cost + max_tokens + penalties[index]
        while starts and starts[-1][0] >= cost:
            starts.pop()
        starts.append((cost, position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(previous[path[-1]])
    return [positions[index] for index in reversed(path)]


def _pack_run(
    documents: Iterable[tuple], next_sequence_id: int, config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    end_token = np.array([config.end_id], np.uint32)
    for batch in batch_by_size(
        documents, lambda document: len(document[1]) + 1, config.horizon_tokens
    ):
        stream = np.concatenate([part for _, ids in batch for part in (ids, end_token)])
        doc_bounds = np.cumsum([0, *(len(ids) + 1 for _, ids in batch)])
        positions, penalties = _candidate_cuts(
            doc_bounds, np.flatnonzero(stream >= SENTENCE_END) + 1, config
        )
        cuts = np.array(
            find_optimal_cuts(positions.tolist(), penalties.tolist(), config.max_tokens)
        )
        stream &= SENTENCE_END - 1

        bounds = np.union1d(doc_bounds, cuts)
        starts, lengths = bounds[:-1], np.diff(cuts)
        doc_index, sequence_index = (
            np.searchsorted(edges, starts, side="right") - 1
            for edges in (doc_bounds, cuts)
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array([doc_id for doc_id, _ in batch], pa.int64()).take(
                    doc_index
                ),
                "start": starts - doc_bounds[doc_index],
                "length": np.diff(bounds),
                "doc_tokens": np.diff(doc_bounds)[doc_index],
                "sequence_id": next_sequence_id + sequence_index,
                "offset": starts - cuts[sequence_index],
                "padded_length": np.where(
                    lengths & (lengths - 1), config.max_tokens, lengths
                )[sequence_index],
                "ids": pa.array(
                    [
                        piece.astype("<u4").tobytes()
                        for piece in np.split(stream, starts[1:])
                    ],
                    pa.binary(),
                ),
            }
        )
        next_sequence_id += len(lengths)


def _candidate_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, ...]:
    """Return cut positions and penalties for all boundaries, plus evenly spaced fallbacks inside long sentences."""
    boundaries = np.sort(np.concatenate([doc_bounds, sentence_ends]))
    step = max(1, config.max_tokens // _FALLBACK_CUTS_PER_SEQUENCE)
    long_sentences = np.flatnonzero(np.diff(boundaries) > step)
    fallback_cuts = [
        np.arange(boundaries[i] + step, boundaries[i + 1], step) for i in long_sentences
    ]
    positions = np.sort(np.concatenate([boundaries, *fallback_cuts]))
    penalties = np.full(len(positions), config.mid_sentence_penalty)
    penalties[np.searchsorted(positions, sentence_ends)] = config.sentence_cut_penalty
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    return positions, penalties
