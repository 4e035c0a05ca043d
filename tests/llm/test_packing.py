"""Tests for sequence packing: exact token ID round trips and best-fit placement against a linear search."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidloom.llm import queries
from bidloom.llm.packing import (
    BestFitSegmentTree,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from bidloom.llm.token_ids import Encoder
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows, get_tokenizer_path

TOKENIZER = queries.PACKING_TOKENIZER


def expected_chunks(rows, window):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids), ids[start : start + window]


@settings(deadline=None, database=None)
@given(st.sampled_from([16, 21, 32]), st.lists(st.integers(1, 16)))
def test_segment_tree_selects_best_fit_sequence(window, lengths):
    tree = BestFitSegmentTree(window)
    free_space = defaultdict(lambda: window)
    for length in lengths:
        best_fit = min(
            (space for space in free_space.values() if space >= length), default=window
        )
        sequence_id, offset = tree.place(length)
        assert free_space[sequence_id] == best_fit == window - offset
        free_space[sequence_id] -= length


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    edge_cases = [
        *"aBÉÿß×,#)Σİ'1. \n\v\x1c\x85\xa0\N{COMBINING ACUTE ACCENT}😀",
        "'s",
        "<|endoftext|>",
    ]
    fragments = st.sampled_from(edge_cases) | st.characters(codec="utf-8")

    @settings(deadline=None, database=None, max_examples=400)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1))
    def assert_matches_tokenizer(texts):
        ids, bounds = encoder.encode(pa.array(texts))
        actual = [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer()


def test_encoder_respects_alphabetic_added_token():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    tokenizer.add_tokens(["kalomi"])
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array(["Rukalomi kalomi."]))
    assert (
        ids.tolist()
        == tokenizer.encode("Rukalomi kalomi.", add_special_tokens=False).ids
    )


def test_sequences_contain_each_token_once_for_edge_case_rows(spark):
    pieces = split_into_pieces(
        documents(spark, make_edge_case_rows()),
        get_tokenizer_path(TOKENIZER),
        1,
        window=100,
    )
    actual = []
    for row in assemble_sequences(
        pack_pieces(pieces, 2, window=100), window=100, pad_id=-1
    ).collect():
        n_tokens = sum(row.lengths)
        assert row.input_ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [-1] * (100 - n_tokens)
        )
        ends = accumulate(row.lengths)
        actual += [
            (doc_id, row.input_ids[end - n : end])
            for doc_id, n, end in zip(row.doc_ids, row.lengths, ends)
        ]
    assert_rows(
        actual,
        [
            (doc_id, ids)
            for doc_id, _, _, ids in expected_chunks(make_edge_case_rows(), 100)
        ],
    )


def test_longer_pieces_are_placed_first(spark):
    pieces = make_df(
        spark, "length long, offset string", [(n, "old") for n in (2, 5, 4, 7, 1, 3, 8)]
    )
    expected = [
        (8, 0, 0),
        (2, 0, 8),
        (7, 1, 0),
        (3, 1, 7),
        (5, 2, 0),
        (4, 2, 5),
        (1, 2, 9),
    ]
    assert_rows(pack_pieces(pieces, 1, window=10), expected)


def test_empty_input(spark):
    packed = queries.pack_documents(documents(spark, []), with_ids=True)
    assert packed.isEmpty() and assemble_sequences(packed).isEmpty()


def test_padding_is_bounded_with_more_batches_than_tasks(spark):
    lengths = np.minimum(
        np.random.default_rng(0).geometric(1 / 500, 40_000), 2048
    ).tolist()
    packed = pack_pieces(
        make_df(spark, "doc_id long, length long", enumerate(lengths)), batches=11
    )
    stats = (
        packed.groupBy("sequence_id")
        .agg(F.sum("length"), F.expr("max(offset + length)"))
        .collect()
    )
    assert all(n_tokens == end <= 2048 for _, n_tokens, end in stats) and sum(
        row[1] for row in stats
    ) == sum(lengths)
    assert len(stats) <= 1.001 * sum(lengths) / 2048 + 11


def test_query_packs_sample_near_optimally(spark, data_dir, sample_rows):
    actual = queries.packed_sequences(spark, data_dir).orderBy("offset").collect()
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), total)
        for doc_id, start, total, ids in expected_chunks(sample_rows, 2048)
    ]
    assert_rows([row[:5] for row in actual], expected)
    sequence_lengths = defaultdict(int)
    for row in actual:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.01 * math.ceil(
        sum(sequence_lengths.values()) / 2048
    )
