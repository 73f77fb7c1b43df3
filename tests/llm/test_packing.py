"""Tests for sequence packing against the reference tokenizer and a quadratic-time search for optimal cuts."""

import os
import random
import zlib
from itertools import accumulate, groupby, pairwise
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotebars.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from quotebars.llm.queries import PACKING_CONFIG, packed_pieces, tokenizer_path
from quotebars.llm.tables import read_corpus_table
from quotebars.llm.tokens import SENTENCE_END, SentenceEncoder
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)


def tokenize_texts(texts, path=None):
    tokenizer = Tokenizer.from_file(path or tokenizer_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def collect_sorted_pieces(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def concat_token_ids(pieces):
    return np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()


def sequence_lengths(pieces):
    lengths = []
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        sequence_pieces = list(sequence_pieces)
        *offsets, length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets
        lengths.append(length)
    return lengths


@pytest.mark.parametrize("seed", range(20))
def test_monotonic_queue_finds_minimum_cost_cuts(seed):
    rng, max_tokens = random.Random(seed), 30
    positions = list(
        accumulate(
            rng.choices(range(1, rng.choice((8, max_tokens + 1))), k=80), initial=0
        )
    )
    penalty = {position: rng.choice((0, 5, 40)) for position in positions}
    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = penalty[end] + min(
            min_cost[start] + max_tokens - (end - start)
            for start in min_cost
            if end - start <= max_tokens
        )
    cuts = find_optimal_cuts(positions, list(penalty.values()), max_tokens)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(
        np.diff(cuts)
    ) <= max_tokens
    assert (
        sum(max_tokens - (end - start) + penalty[end] for start, end in pairwise(cuts))
        == min_cost[positions[-1]]
    )


def test_per_word_encoding_matches_reference_tokenizer():
    fragments = [
        *"aBzéÉßÿµªİΣ.,.,'!0_-  \t\n",
        "the",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "😀",
        "中",
    ]
    fragments += map(chr, (0, 0x1C, 0x85, 0xA0, 0xD7, 0x301, 0x30C, 0x2003))
    rng = random.Random(1)
    encoder = SentenceEncoder(Path(tokenizer_path()).read_text("utf-8"))
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert [
        [*(encoder.encode(text) % SENTENCE_END).tolist(), 2] for text in texts
    ] == tokenize_texts(texts)


def test_detects_sentence_boundaries_in_text_without_spaces():
    # A synthetic Chinese sentence, repeated ten times.
    ids = SentenceEncoder(Path(tokenizer_path()).read_text("utf-8")).encode(
        "这是一个句子。" * 10
    )
    assert np.count_nonzero(ids >= SENTENCE_END) == 10


def test_packs_all_tokens_in_order_with_high_utilization(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    doc_ids, texts = zip(
        *collect_rows(
            read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
        ),
        strict=True,
    )
    token_ids = dict(zip(doc_ids, tokenize_texts(texts), strict=True))
    pieces = collect_sorted_pieces(packed_pieces(spark, data_dir))
    covered_positions = [
        (piece.doc_id, i)
        for piece in pieces
        for i in range(piece.start, piece.start + piece.length)
    ]
    assert covered_positions == [
        (doc_id, i)
        for doc_id in sorted(token_ids)
        for i in range(len(token_ids[doc_id]))
    ]
    for piece in pieces:
        doc_token_ids = np.array(token_ids[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(doc_token_ids),
            zlib.crc32(doc_token_ids[piece.start :][: piece.length]),
        )
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 4096 and len(lengths) <= sum(lengths) / 4096 * 1.01 + 1


@pytest.mark.parametrize("tokenizer_file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cuts_align_with_document_or_sentence_boundaries(spark, tokenizer_file):
    path = os.path.join(os.path.dirname(tokenizer_path()), tokenizer_file)
    texts = [" ".join(["It is so."] * count) for count in (3, 400, 20, 90, 150)]
    pieces = collect_sorted_pieces(
        pack_documents(
            documents(spark, texts), path, PackingConfig(end_id=2, max_tokens=256)
        )
    )
    assert concat_token_ids(pieces) == sum(tokenize_texts(texts, path), [])
    assert {concat_token_ids([piece])[-1] for piece in pieces} == set(
        tokenize_texts(["."], path)[0]
    )


def test_packing_preserves_order_regardless_of_partitioning(spark):
    texts = [generate_text(seed, 5 + seed % 60) for seed in range(300)]
    config = PackingConfig(end_id=2, max_tokens=128, horizon_tokens=2_000)
    pieces, repartitioned_pieces = (
        collect_sorted_pieces(
            pack_documents(
                documents(spark, texts).repartition(n_partitions),
                tokenizer_path(),
                config,
                docs_per_run=80,
            )
        )
        for n_partitions in (1, 5)
    )
    assert (
        pieces == repartitioned_pieces
        and len({piece.sequence_id >> 32 for piece in pieces}) == 4
    )
    assert (
        concat_token_ids(pieces) == sum(tokenize_texts(texts), [])
        and max(sequence_lengths(pieces)) <= 128
    )


def test_packs_edge_case_rows_in_input_or_id_order(spark):
    pieces = collect_sorted_pieces(
        pack_documents(
            create_edge_case_documents(spark),
            tokenizer_path(),
            PACKING_CONFIG,
            order_by=None,
        )
    )
    assert concat_token_ids(pieces) == sum(
        tokenize_texts(row["text"] for row in EDGE_CASE_ROWS), []
    )
    assert [piece.doc_id for piece in pieces if piece.start == 0] == [
        row["doc_id"] for row in EDGE_CASE_ROWS
    ]
    ordered_by_id = collect_sorted_pieces(
        pack_documents(
            create_edge_case_documents(spark),
            tokenizer_path(),
            PACKING_CONFIG,
            docs_per_run=7,
        )
    )
    assert (
        sorted(concat_token_ids(ordered_by_id)) == sorted(concat_token_ids(pieces))
        and ordered_by_id[0].doc_id is None
    )
    assert (
        pack_documents(documents(spark, []), tokenizer_path(), PACKING_CONFIG).count()
        == 0
    )


@pytest.mark.parametrize(("text", "padded_length"), [("a b", 16), ("a b c", 4)])
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, text, padded_length
):
    pieces_df = pack_documents(
        documents(spark, [text]),
        tokenizer_path(),
        PackingConfig(end_id=2, max_tokens=16),
    )
    assert (
        concat_token_ids(assemble_sequences(pieces_df, pad_id=7).collect())
        == (tokenize_texts([text])[0] + [7] * 16)[:padded_length]
    )
