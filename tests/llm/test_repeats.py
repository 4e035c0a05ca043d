"""Tests for exact substring deduplication against a brute-force sliding-window count."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidloom.llm import queries
from bidloom.llm.bucket_refinement import SuffixBuckets
from bidloom.llm.repeats import remove_repeats
from tests.compare import assert_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def brute_force(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[i : i + min_length]
        for data in texts
        for i in range(len(data) - min_length + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if counts[data[i : i + min_length]] > 1:
                duplicate_mask[i : i + min_length] = b"\1" * min_length
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], retained


@settings(deadline=None, database=None)
@given(st.text("ab\0ÿ", min_size=1, max_size=120), st.integers(1, 40))
def test_buckets_sort_and_group_suffixes_to_exact_depth(text, depth):
    data = text.encode()
    buckets = SuffixBuckets(data, depth)
    entries = [
        (data[start : start + depth], buckets.pointers[start])
        for start in buckets.suffixes
        if start + depth <= len(data)
    ]
    assert entries == sorted(entries)
    assert (
        len(set(entries))
        == len({prefix for prefix, _ in entries})
        == len({pointer for _, pointer in entries})
    )


@pytest.mark.parametrize("segments_per_anchor", [2, 1000])
def test_handles_shared_passages_near_duplicates_and_edge_cases(
    spark, no_broadcast, segments_per_anchor
):
    passage = generate_text(1, 60)
    ascii_only = generate_text(2, 60).encode("ascii", "ignore").decode()
    rows = [
        *make_edge_case_rows(),
        *[
            (n, f"{generate_text(100 + n, 40)} {passage} {generate_text(200 + n, 40)}")
            for n in range(30)
        ],
        *[
            (40 + n, replace_random_words(generate_text(3, 300), 3, n))
            for n in range(5)
        ],
        (50, f"<{ascii_only[:199]}>"),
        (51, f"[{ascii_only[:199]}]"),
        (52, f"<{ascii_only[200:400]}>{generate_text(4, 40)}[{ascii_only[200:400]}]"),
        (53, "z" * 201),
        (54, "y" * 200),
        (55, "é" + ascii_only[::-1]),
        (56, "©" + ascii_only[::-1]),
    ]
    actual = remove_repeats(documents(spark, rows), 200, segments_per_anchor)
    assert_rows(actual, brute_force(rows, 200))


def test_handles_dense_repeats_over_small_alphabet(spark):
    rng = Random(0)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(200))))
        for doc_id in range(60)
    ]
    assert_rows(remove_repeats(documents(spark, rows), 17, 20), brute_force(rows, 17))


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir, sample_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(removed_spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, removed_spans, retained in brute_force(sample_rows, 200)
    ]
    assert_rows(queries.repeated_passages(spark, data_dir), expected)
