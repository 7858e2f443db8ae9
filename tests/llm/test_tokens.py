"""Encoding, token counting and packing match the tokenizer library's output on unsplit texts."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorloom.llm import bpe, queries
from sensorloom.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_packs,
)
from sensorloom.llm.token_counts import count_tokens
from sensorloom.llm.tokenizing import ByteDecoder, Encoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_rows, data_folder, collect_sorted_rows, table

BYTES = tokenizer_path(queries.BYTE_TOKENIZER)
WORDS = tokenizer_path(queries.WORD_TOKENIZER)
FRAGMENTS = [*" \n\t'sa1.|é東😀̣́ 　하İ", "  ", "ll", "the", "<|endoftext|>", "a" * 40]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=150).map("".join)
CHUNKING_EDGE_CASES = [
    "a" * 3001,
    "=" * 9001,
    " " * 900 + "x" + "\n" * 901,
    "1234567" * 300,
    "x" + "̕" * 700 + "̇",
    "<|endoftext|>" * 120,
    "東京😀" * 400,
    *("".join(random.Random(seed).choices(FRAGMENTS, k=900)) for seed in range(12)),
    " ".join(filter(None, EDGE_CASE_TEXTS)) * 9,
    generate_text(1, 3000),
]


@cache
def tool(kind, path):
    return kind(Path(path).read_text())


def reference_token_ids(path, text):
    return (
        tool(Tokenizer.from_str, path).encode(text or "", add_special_tokens=False).ids
    )


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, max_size=4), st.sampled_from([BYTES, WORDS]))
def test_per_word_encoding_matches_reference(texts, path):
    actual = tool(Encoder, path).encode(pa.array(["skipped ", *texts], pa.string())[1:])
    assert actual.to_pylist() == [reference_token_ids(path, text) for text in texts]


@settings(deadline=None, database=None)
@given(TEXTS, TEXTS, st.integers(1, 9))
def test_concatenation_equals_encoding_the_joined_text(left, right, repeats):
    halves = [
        np.array(reference_token_ids(BYTES, text * repeats), np.int32)
        for text in (left, right)
    ]
    joined = bpe.concat_token_ids(
        *halves, tool(Encoder, BYTES), tool(ByteDecoder, BYTES)
    )
    assert joined.tolist() == reference_token_ids(
        BYTES, left * repeats + right * repeats
    )


def test_round_trip_is_exact_across_merge_tree_depths():
    rows = make_edge_case_rows(CHUNKING_EDGE_CASES)
    decoded_df = bpe.decode(bpe.encode(documents(rows), BYTES, leaf_bytes=50), BYTES)
    assert_rows(
        decoded_df,
        [
            (doc_id, reference_token_ids(BYTES, text), text or "")
            for doc_id, text in rows
        ],
    )


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8():
    partial_emoji_ids = reference_token_ids(BYTES, "😀")[:1]
    ids_df = table(
        "doc_id bigint, ids array<int>",
        [(1, None), (2, [64, None, -1, 999_999, 65]), (3, partial_emoji_ids)],
    )
    assert_rows(bpe.decode(ids_df, BYTES).drop("ids"), [(1, ""), (2, "ab"), (3, "�")])


def test_decoder_rejects_normalizing_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tool(ByteDecoder, WORDS)


@pytest.mark.parametrize(("path", "overlap"), [(WORDS, 80), (WORDS, 10), (BYTES, 80)])
def test_chunked_token_counts_are_exact_even_when_overlap_must_grow(path, overlap):
    rows = make_edge_case_rows(CHUNKING_EDGE_CASES)
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(path, text)))
        for doc_id, text in rows
    ]
    assert_rows(
        count_tokens(documents(rows), path, chunk_chars=157, overlap_chars=overlap),
        expected,
    )


def test_multi_slice_batch_matches_per_text_counts_and_round_trips():
    texts = [generate_text(2, 4000), generate_text(3, 7000), None]
    rows = [(doc_id, texts[doc_id % 3]) for doc_id in range(240)]
    docs_df = documents(rows).coalesce(1)
    counts = [len(reference_token_ids(WORDS, text)) for text in texts]
    assert_rows(
        count_tokens(docs_df, WORDS).drop("n_bytes"),
        [(doc_id, counts[doc_id % 3]) for doc_id, _ in rows],
    )
    assert_rows(
        bpe.decode(bpe.encode(docs_df, BYTES), BYTES).drop("ids"),
        [(doc_id, text or "") for doc_id, text in rows],
    )


@given(st.lists(st.integers(1, 20), max_size=80))
@settings(deadline=None, database=None)
def test_packing_plan_matches_worst_fit_decreasing(lengths):
    lengths = sorted(lengths, reverse=True)
    expected_sizes = []
    for length in lengths:
        expected_sizes.sort()
        if expected_sizes and expected_sizes[0] + length <= 20:
            expected_sizes[0] += length
        else:
            expected_sizes.append(length)
    sequence_sizes = Counter()
    for placement in plan_packs(Counter(lengths), 20):
        for piece_index in range(placement.n_pieces):
            sequence_index, slot = divmod(piece_index, placement.per_sequence)
            length = lengths[placement.first_rank + piece_index]
            assert (
                sequence_sizes[placement.first_sequence + sequence_index]
                == placement.first_offset + slot * length
            )
            sequence_sizes[placement.first_sequence + sequence_index] += length
    assert sorted(sequence_sizes.values()) == sorted(expected_sizes)


def test_packing_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_packs({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 100_000
    )


def test_packed_sequences_contain_each_token_exactly_once(many_partitions):
    rows = make_edge_case_rows(
        [
            *["the same short text"] * 60,
            *(generate_text(seed, seed * 3) for seed in range(40)),
        ]
    )
    packed_df = pack_pieces(tokenize_and_split(documents(rows), WORDS, 1, 64), 64)
    assembled = collect_sorted_rows(
        assemble_sequences(packed_df, 7, 64), "sequence_id", "n_tokens", "ids"
    )
    sequences = [np.frombuffer(ids, "<u4").tolist() for *_, ids in assembled]
    assert all(
        sequences[seq_id][n_tokens:] == [7] * (64 - n_tokens)
        for seq_id, n_tokens, _ in assembled
    )
    pieces = collect_sorted_rows(
        packed_df, "doc_id", "start", "sequence_id", "offset", "length"
    )
    actual = Counter(
        (doc_id, start, *sequences[seq_id][offset : offset + size])
        for doc_id, start, seq_id, offset, size in pieces
    )
    doc_tokens = [
        (doc_id, [*reference_token_ids(WORDS, text), 1]) for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 64])
        for doc_id, ids in doc_tokens
        for start in range(0, len(ids), 64)
    )
    assert sum(len(ids) for _, ids in doc_tokens) > 0.97 * 64 * len(sequences)


def test_packing_rejects_oversized_and_null_length_pieces():
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(
                "doc_id bigint, start bigint, length bigint",
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
            ),
            8,
        )


def test_empty_input_returns_no_rows():
    assert bpe.decode(bpe.encode(documents([]), BYTES), BYTES).isEmpty()
    assert count_tokens(documents([]), WORDS).isEmpty()
    assert queries.packing_manifest(documents([])).isEmpty()


def test_round_trip_and_count_queries(spark):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    expected_round_trips, expected_counts = [], []
    for doc_id, text in read_stored_rows():
        ids = reference_token_ids(BYTES, text)
        n_tokens = len(reference_token_ids(WORDS, text))
        expected_round_trips.append(
            (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        )
        expected_counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 2048))
    assert_rows(
        queries.bpe_round_trip(spark, data_folder("sf0.001")), expected_round_trips
    )
    assert_rows(queries.token_counts(spark, data_folder("sf0.001")), expected_counts)


def test_packing_query(spark):
    ids = {
        doc_id: np.array([*reference_token_ids(WORDS, text), 1], "<u4")
        for doc_id, text in read_stored_rows()
    }
    sequence_sizes = defaultdict(int)
    for piece in (
        queries.packed_pieces(spark, data_folder("sf0.001")).orderBy("offset").collect()
    ):
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(ids[piece.doc_id]),
            sequence_sizes[piece.sequence_id],
        )
        sequence_sizes[piece.sequence_id] += piece.length
    assert (
        sum(sequence_sizes.values())
        == sum(map(len, ids.values()))
        > 0.97 * 2048 * len(sequence_sizes)
    )
    assert max(sequence_sizes.values()) == 2048
