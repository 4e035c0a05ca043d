"""Tests for token files: Elias-Fano encoding against plain lists and round trips against the tokenizer."""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from bidloom.llm import elias_fano, queries
from bidloom.llm.byte_level_ids import ByteLevelEncoder
from bidloom.llm.token_files import (
    TokenFile,
    audit_token_files,
    read_manifest,
    read_token_files,
    with_global_offsets,
    write_token_files,
)
from tests.compare import assert_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
)

TOKENIZER = queries.TOKEN_FILE_TOKENIZER


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1)).map(sorted))
def test_select_round_trips_sorted_values(values):
    sequence = elias_fano.EliasFano(
        b"pad" + elias_fano.encode(np.array(values, np.uint64)), 3
    )
    assert sequence.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        sequence.select(np.array([len(values)]))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1)).map(sorted))
def test_rank_counts_values_at_or_below_bound(values):
    sequence = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    bounds = [0, 2**64 - 1, *values, *[value - 1 for value in values if value]]
    assert sequence.rank(np.array(bounds, np.uint64)).tolist() == [
        bisect_right(values, n) for n in bounds
    ]


@pytest.mark.parametrize("mean", [1, 3, 1000])
def test_elias_fano_meets_space_bound_with_outlier_gap(mean):
    gaps = np.random.default_rng(0).geometric(1 / mean, 50_000)
    gaps[777] = gaps.sum()
    encoded = elias_fano.encode(gaps.cumsum())
    assert 8 * len(encoded) / len(gaps) <= math.log2(gaps.mean()) + 2.25
    assert np.array_equal(
        elias_fano.EliasFano(encoded).select(np.arange(len(gaps))), gaps.cumsum()
    )


def test_rejects_unsorted_values_and_invalid_file_format():
    with pytest.raises(ValueError):
        elias_fano.encode(np.array([2, 1]))
    with pytest.raises(ValueError):
        TokenFile(bytes(100))


@pytest.mark.parametrize(
    ("name", "added"),
    [
        (TOKENIZER, []),
        (TOKENIZER, ["aB"]),
        (TOKENIZER, ["a,"]),
        (TOKENIZER, ["\na"]),
        (TOKENIZER, [AddedToken("#", rstrip=True)]),
        (queries.PACKING_TOKENIZER, []),
    ],
)
def test_cached_chunk_encoding_matches_tokenizer(name, added):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.add_tokens(added)
    encoder = ByteLevelEncoder(tokenizer.to_str())
    edge_cases = [
        *"aBÉÿß×,#!'1.  \n\n\v\x1c\x85\xa0\N{COMBINING ACUTE ACCENT}😀",
        "'s",
        "aB,",
        "<|endoftext|>",
    ]
    fragments = st.sampled_from(edge_cases) | st.characters(codec="utf-8")

    @settings(deadline=None, database=None, max_examples=200)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1))
    def assert_matches_tokenizer(texts):
        ids, bounds = encoder.encode(pa.array(texts))
        actual = [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])]
        assert actual == [encode_text(tokenizer, text) for text in texts]

    assert_matches_tokenizer()


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, configure, no_broadcast, end_id
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    output_dir = str(tmp_path / "token files")
    rows = [
        *make_edge_case_rows(),
        (-(2**63), "least"),
        (2**63 - 1, "most"),
        *[(n, generate_text(n, n)) for n in range(120)],
    ]
    write_token_files(
        documents(spark, rows),
        output_dir,
        get_tokenizer_path(TOKENIZER),
        end_id,
        file_bytes=4000,
    )

    actual = (
        with_global_offsets(read_token_files(spark, output_dir), output_dir)
        .orderBy("start")
        .collect()
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in actual]
    doc_ids = [row.doc_id for row in actual]
    assert_rows(
        zip(doc_ids, ids),
        [(doc_id, [*encode_text(tokenizer, text), end_id]) for doc_id, text in rows],
    )
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        list(map(len, ids))
    ).tolist()

    file_names = [
        row.file for row in read_manifest(spark, output_dir).orderBy("start").collect()
    ]
    assert len(file_names) > 8 and all(name.endswith(".tokens") for name in file_names)
    files = [
        TokenFile(np.memmap(f"{output_dir}/{name}", mode="r")) for name in file_names
    ]
    assert [file[i].tolist() for file in files for i in range(len(file))] == ids
    assert {file.ids.itemsize for file in files} == {2 if end_id < 2**16 else 4}


def test_looks_up_documents_by_id_and_token_offset(spark, tmp_path):
    output_dir = tmp_path / "tokens"
    rows = [*make_edge_case_rows(), (-(2**63), "least"), (2**63 - 1, "most")]
    write_token_files(
        documents(spark, rows), str(output_dir), get_tokenizer_path(TOKENIZER), 2
    )
    files = [TokenFile(path.read_bytes()) for path in output_dir.glob("*.tokens")]
    assert sum(map(len, files)) == len(rows)
    for file in files:
        doc_ids = file.doc_ids(0, len(file)).to_pylist()
        for lookup_id in {0, 9000, 9008, *dict(rows)} - {None}:
            assert list(file.find(lookup_id)) == [
                n for n, doc_id in enumerate(doc_ids) if doc_id == lookup_id
            ]
        token_to_doc = np.repeat(
            np.arange(len(file)), [len(file[n]) for n in range(len(file))]
        )
        boundaries = np.flatnonzero(
            np.diff(token_to_doc, prepend=-1) | np.diff(token_to_doc, append=-1)
        )
        assert np.array_equal(file.documents_at(boundaries), token_to_doc[boundaries])
        with pytest.raises(IndexError):
            file.documents_at(np.array([len(token_to_doc)]))


def test_audit_reports_missing_and_unlisted_files(spark, tmp_path):
    output_dir = tmp_path / "tokens"
    rows = [(n, generate_text(n, 200)) for n in range(10)]
    write_token_files(
        documents(spark, rows),
        str(output_dir),
        get_tokenizer_path(TOKENIZER),
        2,
        file_bytes=4000,
    )
    assert audit_token_files(spark, str(output_dir)).isEmpty()
    missing_file = min(output_dir.glob("*.tokens"))
    missing_file.rename(output_dir / "stray.tokens")
    assert_rows(
        audit_token_files(spark, str(output_dir)),
        [(missing_file.name, "missing"), ("stray.tokens", "unlisted")],
    )


def test_empty_input(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, []), output_dir, get_tokenizer_path(TOKENIZER), 2
    )
    assert with_global_offsets(
        read_token_files(spark, output_dir), output_dir
    ).isEmpty()
    assert audit_token_files(spark, output_dir).isEmpty()


def test_query_matches_tokenizer(spark, data_dir, sample_rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in sorted(sample_rows):
        ids = np.array([*encode_text(tokenizer, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.stored_token_ids(spark, data_dir), expected)
