"""Score documents with a stupid-backoff language model (Brants et al., "Large Language Models in Machine
Translation", 2007).

The model consists of n-gram count tables, hash-partitioned into shards. Scoring is a join against those tables:

1. Documents are grouped into chunks of about a million words, and each chunk is exploded into its distinct n-grams.
2. The n-grams are grouped by shard, aggregated into the count table and joined with it.
3. The counts are shuffled back to their chunks, where each word backs off to its longest known n-gram and the log
   scores are summed per document.

Each n-gram is sent to its shard once per chunk regardless of its frequency, which avoids skew. All rows from one chunk
to one shard are shuffled as a single sorted, compressed array, at about five bytes each. N-grams are keyed by a 56-bit
hash.

With very many shards, those arrays would be too short to be efficient. The shuffle then takes several hops: first to
one of a few coarse shards, where arrays from many chunks are merged and split into finer shards. The counts return
along the same path.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebars.llm.tables import Workspace, materialize
from quotebars.llm.text import batch_by_size, ngram_hashes, iter_rows, word_hashes

_HASH_BITS = 56
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_CHUNK_SCHEMA = "chunk bigint, n_words bigint, doc_ids array<bigint>, lengths binary, vocabulary binary, codes binary"
_NGRAMS_SCHEMA = "n bigint, shard bigint, chunk bigint, ngrams binary, counts binary"
_LOOKUP_RESULT_SCHEMA = "n bigint, shard bigint, chunk bigint, counts binary"
_SCORE_SCHEMA = "doc_id bigint, n_words bigint, n_backoffs bigint, n_unknown bigint, log_score double"


@dataclass(frozen=True)
class BackoffModel:
    """Model parameters: the maximum n-gram order and the factor applied at each backoff.

    The size settings do not affect scores. `chunk_words` and `shard_ngrams` bound task memory, and `fan_out` limits
    the number of shards that a task writes to.
    """

    order: int = 3
    backoff: float = 0.4
    chunk_words: int = 1_000_000
    shard_ngrams: int = 2_000_000
    fan_out: int = 4_096

    def __post_init__(self) -> None:
        if self.order < 1 or self.fan_out < 2:
            raise ValueError("the order must be at least 1 and the fan-out at least 2")

    def hops(self, n_shards: int) -> list[int]:
        """Return the shard count after each shuffle hop, ending with `n_shards`."""
        return (
            [n_shards]
            if n_shards <= self.fan_out
            else [*self.hops(math.ceil(n_shards / self.fan_out)), n_shards]
        )


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts for a corpus of `n_words` words. `table` has one row per n-gram order `n` and `shard`."""

    table: DataFrame
    n_words: int
    n_shards: int
    model: BackoffModel


def score_corpus(docs: DataFrame, model: BackoffModel = BackoffModel()) -> DataFrame:
    """Score each row of `docs(doc_id, text)` using the n-gram counts of all other rows (leave-one-out).

    A document's own counts are excluded because every n-gram would otherwise be known. Text is lowercased and
    split on ASCII whitespace and punctuation. A word scores count(context and word) / count(context) for the longest
    known context within its document, times the backoff factor for each word dropped from the context. An unknown
    word backs off once more and gets a count of 1. `log_score` is the sum of the natural logs, and `perplexity` is
    exp(-log_score / n_words). `n_backoffs` and `n_unknown` count backoffs and out-of-vocabulary words.

    A null text, or one without words, scores 0 with a null perplexity. Duplicate rows are separate documents, so they
    contribute to each other's counts. Other columns are ignored.
    """
    chunks, n_words, n_shards = _encode_chunks(docs, model)
    hops = model.hops(n_shards)
    lookup_results = _lookup_ngram_counts(
        _distinct_ngrams(chunks, hops[0], model), hops
    )
    return _aggregate_document_scores(
        chunks, lookup_results, n_words, model, leave_own_out=True
    )


def count_ngrams(
    corpus: DataFrame, model: BackoffModel = BackoffModel()
) -> NgramCounts:
    """Build n-gram count tables from `corpus(doc_id, text)` for use with `score_documents`."""
    chunks, n_words, n_shards = _encode_chunks(corpus, model)
    hops = model.hops(n_shards)
    table = _distinct_ngrams(chunks, hops[0], model)
    for current_shards, next_shards in zip(hops, [*hops[1:], n_shards], strict=True):
        table = _merge_bundles(
            _assign_bundles(table, current_shards, n_shards), next_shards
        )
    return NgramCounts(materialize(table, "ngram-counts"), n_words, n_shards, model)


def score_documents(docs: DataFrame, counts: NgramCounts) -> DataFrame:
    """Score documents like `score_corpus`, but using another corpus's counts and without leave-one-out."""
    chunks, _, n_shards = _encode_chunks(docs, counts.model)
    hops = counts.model.hops(max(n_shards, counts.n_shards))

    def reshard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, _, _, ngrams, totals in iter_rows(batches):
            yield _partition_by_shard(
                n,
                None,
                np.cumsum(_decompress_ints(ngrams)),
                _decompress_ints(totals),
                hops[0],
            )

    lookup_keys = _distinct_ngrams(chunks, hops[0], counts.model).withColumn(
        "counts", F.lit(None)
    )
    lookup_results = _lookup_ngram_counts(
        counts.table.mapInArrow(reshard, _NGRAMS_SCHEMA).unionByName(lookup_keys), hops
    )
    return _aggregate_document_scores(
        chunks, lookup_results, counts.n_words, counts.model, leave_own_out=False
    )


def _encode_chunks(docs: DataFrame, model: BackoffModel) -> tuple[DataFrame, int, int]:
    """Return the documents as dictionary-encoded chunks, the total word count and the required shard count."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed_docs = (
            (doc_id, word_hashes(_words(text or "")))
            for doc_id, text in iter_rows(batches)
        )
        for chunk_index, chunk_docs in enumerate(
            batch_by_size(hashed_docs, lambda row: len(row[1]) + 8, model.chunk_words)
        ):
            doc_ids, words = zip(*chunk_docs, strict=True)
            encoded = pa.array(np.concatenate(words)).dictionary_encode()
            yield pa.record_batch(
                {
                    "chunk": [(TaskContext.get().partitionId() << 32) + chunk_index],
                    "n_words": [len(encoded)],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "lengths": [_compress_ints(np.array(list(map(len, words))))],
                    "vocabulary": [_compress_ints(encoded.dictionary.to_numpy())],
                    "codes": [_compress_ints(encoded.indices.to_numpy())],
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    chunks = materialize(
        texts.mapInArrow(encode_partition, _CHUNK_SCHEMA), "word-chunks"
    )
    n_words = chunks.agg(F.sum("n_words")).first()[0] or 0
    return chunks, n_words, max(1, math.ceil(n_words / model.shard_ngrams))


def _distinct_ngrams(
    chunks: DataFrame, n_shards: int, model: BackoffModel
) -> DataFrame:
    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, _, _, *compressed in iter_rows(batches):
            words, _, word_positions = _decode_chunk(*compressed)
            for n in range(1, model.order + 1):
                _, ngrams = _extract_ngrams(words, word_positions, n)
                yield _partition_by_shard(
                    n, chunk_id, *np.unique(ngrams, return_counts=True), n_shards
                )

    return chunks.mapInArrow(explode_ngrams, _NGRAMS_SCHEMA)


def _lookup_ngram_counts(ngrams: DataFrame, hops: Sequence[int]) -> DataFrame:
    """For each row with a non-null `chunk`, look up its n-gram counts, summed over all rows with non-null `counts`."""

    def join_counts(rows: pa.Table) -> pa.Table:
        _, counts, indices = _build_count_table(rows)
        return _build_lookup_results(rows, counts, indices)

    def propagate_counts(rows: pa.Table, lookup_results: pa.Table) -> pa.Table:
        *_, indices = _build_count_table(rows)
        counts = np.concatenate(
            [
                _decompress_ints(compressed)
                for compressed in lookup_results.sort_by("shard")["counts"].to_pylist()
            ]
        )
        return _build_lookup_results(rows, counts, indices)

    if len(hops) == 1:
        return materialize(
            ngrams.groupBy("n", "shard").applyInArrow(
                join_counts, _LOOKUP_RESULT_SCHEMA
            ),
            "ngram-totals",
        )
    with Workspace(ngrams.sparkSession, "ngram-bundles") as workspace:
        bundled = workspace.land(_assign_bundles(ngrams, hops[0], hops[-1]))
        next_hop_results = _lookup_ngram_counts(
            _merge_bundles(bundled, hops[1]), hops[1:]
        )
        cogrouped = bundled.groupBy("n", "bundle").cogroup(
            next_hop_results.groupBy("n", "chunk")
        )
        return materialize(
            cogrouped.applyInArrow(propagate_counts, _LOOKUP_RESULT_SCHEMA),
            "ngram-totals",
        )


def _assign_bundles(ngrams: DataFrame, n_shards: int, final_shards: int) -> DataFrame:
    """Salt each coarse shard to split its rows into bundles about the size of a final shard."""
    salt = F.pmod(F.xxhash64("chunk", "ngrams"), math.ceil(final_shards / n_shards))
    return ngrams.withColumn("bundle", salt * n_shards + F.col("shard"))


def _merge_bundles(bundled: DataFrame, n_shards: int) -> DataFrame:
    """Sum each bundle's counts and partition them into `n_shards` shards, treating the bundle as one chunk."""

    def merge_bundle(rows: pa.Table) -> pa.Table:
        ngrams, counts, _ = _build_count_table(rows)
        return pa.table(
            _partition_by_shard(
                rows["n"][0].as_py(),
                rows["bundle"][0].as_py(),
                ngrams,
                counts,
                n_shards,
            )
        )

    return bundled.groupBy("n", "bundle").applyInArrow(merge_bundle, _NGRAMS_SCHEMA)


def _aggregate_document_scores(
    chunks: DataFrame,
    lookup_results: DataFrame,
    corpus_words: int,
    model: BackoffModel,
    leave_own_out: bool,
) -> DataFrame:
    def score_chunk(chunk: pa.Table, count_rows: pa.Table) -> pa.Table:
        ((_, _, doc_ids, *compressed),) = iter_rows(chunk.to_batches())
        words, doc_indices, word_positions = _decode_chunk(*compressed)
        count_rows = sorted(iter_rows(count_rows.to_batches()))

        def sum_by_document(values: np.ndarray | None) -> np.ndarray:
            return np.bincount(doc_indices, values, len(doc_ids))

        doc_lengths = sum_by_document(None)
        context_counts = np.maximum(
            corpus_words - doc_lengths[doc_indices] * leave_own_out, 1
        )
        relative_freq = 1 / context_counts
        matched_order = np.zeros(len(words), int)
        for n in range(1, model.order + 1):
            end_indices, ngrams = _extract_ngrams(words, word_positions, n)
            if not len(end_indices):
                break
            _, ranks = np.unique(ngrams, return_inverse=True)
            counts = np.zeros(len(words))
            counts[end_indices] = np.concatenate(
                [
                    _decompress_ints(totals)
                    for order, *_, totals in count_rows
                    if order == n
                ]
            )[ranks]
            if leave_own_out:
                counts[end_indices] -= _counts_within_documents(
                    ranks, doc_indices[end_indices]
                )
            is_known = counts > 0
            np.divide(
                counts,
                np.maximum(context_counts, counts),
                out=relative_freq,
                where=is_known,
            )
            matched_order[is_known] = n
            context_counts = np.roll(counts, 1)
        backoffs = np.minimum(word_positions + 1, model.order) - matched_order
        return pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "n_words": doc_lengths,
                "n_backoffs": sum_by_document(backoffs).astype(np.int64),
                "n_unknown": sum_by_document(matched_order == 0).astype(np.int64),
                "log_score": sum_by_document(
                    np.log(relative_freq) + backoffs * math.log(model.backoff)
                ).astype(float),
            }
        )

    scores = (
        chunks.groupBy("chunk")
        .cogroup(lookup_results.groupBy("chunk"))
        .applyInArrow(score_chunk, _SCORE_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", F.exp(F.try_divide(-F.col("log_score"), "n_words"))
    )


def _words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()


def _decode_chunk(
    lengths: bytes, vocabulary: bytes, codes: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a chunk into each word's hash, document index and position within that document."""
    doc_lengths = _decompress_ints(lengths).view(np.int64)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
    words = _decompress_ints(vocabulary)[_decompress_ints(codes).view(np.int64)]
    return (
        words,
        doc_indices,
        np.arange(len(doc_indices))
        - (np.cumsum(doc_lengths) - doc_lengths)[doc_indices],
    )


def _extract_ngrams(
    words: np.ndarray, word_positions: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end indices and hashes of the n-grams that do not cross a document boundary."""
    end_indices = np.flatnonzero(word_positions >= n - 1)
    return end_indices, ngram_hashes(words, n)[end_indices - (n - 1)] >> (
        64 - _HASH_BITS
    )


def _counts_within_documents(ranks: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Count how often the n-gram at each position, identified by its rank, occurs in its own document."""
    sorted_keys = np.sort((ranks << 32) | np.arange(len(ranks)))
    indices = sorted_keys & 0xFFFFFFFF
    run_starts = np.flatnonzero(
        np.diff(sorted_keys - indices + doc_indices[indices], prepend=-1)
    )
    run_lengths = np.diff(run_starts, append=len(ranks))
    counts = np.empty(len(ranks), int)
    counts[indices] = np.repeat(run_lengths, run_lengths)
    return counts


def _partition_by_shard(
    n: int, chunk_id: int | None, ngrams: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Range-partition sorted n-gram hashes and their counts into one row per non-empty shard."""
    shards = (ngrams // -(-(2**_HASH_BITS) // n_shards)).view(np.int64)
    shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
    deltas = np.diff(ngrams, prepend=np.uint64(0))
    deltas[shard_starts] = ngrams[shard_starts]
    return pa.record_batch(
        {
            "n": np.full(len(shard_starts), n),
            "shard": shards[shard_starts],
            "chunk": pa.array([chunk_id] * len(shard_starts), pa.int64()),
            "ngrams": pa.array(
                map(_compress_ints, np.split(deltas, shard_starts)[1:]), pa.binary()
            ),
            "counts": pa.array(
                map(_compress_ints, np.split(counts, shard_starts)[1:]), pa.binary()
            ),
        }
    )


def _build_count_table(
    rows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct n-grams in `rows`, their summed counts and each row's indices into those arrays."""
    ngram_arrays = [
        np.cumsum(_decompress_ints(compressed))
        for compressed in rows["ngrams"].to_pylist()
    ]
    count_arrays = [
        _decompress_ints(compressed) if compressed else np.zeros_like(row_ngrams)
        for row_ngrams, compressed in zip(
            ngram_arrays, rows["counts"].to_pylist(), strict=True
        )
    ]
    ngrams, indices = np.unique(np.concatenate(ngram_arrays), return_inverse=True)
    end_offsets = np.cumsum([len(row_ngrams) for row_ngrams in ngram_arrays])
    return (
        ngrams,
        np.bincount(indices, np.concatenate(count_arrays)),
        np.split(indices, end_offsets[:-1]),
    )


def _build_lookup_results(
    rows: pa.Table, counts: np.ndarray, indices: Sequence[np.ndarray]
) -> pa.Table:
    compressed = pa.array(
        [_compress_ints(counts[row_indices]) for row_indices in indices]
    )
    return (
        rows.select(["n", "shard", "chunk"])
        .append_column("counts", compressed)
        .drop_null()
    )


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers so that small values take little space."""
    return zstandard.compress(
        numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.flatten()
        .view("<u8")
    )
