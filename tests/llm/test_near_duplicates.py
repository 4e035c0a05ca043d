"""Test near-duplicate clusters against all-pairs comparison, and HyperMinHash against known similarities."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from bidloom.llm import hyperminhash, near_links, queries
from bidloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from bidloom.llm.near_links import Likeness, find_group_components
from tests.brute_force import component_labels
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

STRICT_SIMILARITY = Likeness(3, Fraction(85, 100))


def brute_force(rows, config):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - config.shingle_words + 1)) if words else []
        return {b" ".join(words[i : i + config.shingle_words]) for i in starts}

    def is_similar(left, right):
        overlap = len(left & right)
        return (
            overlap
            and Fraction(overlap, len(left) + len(right) - overlap) >= config.similarity
        )

    shingle_sets = [get_shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    labels = component_labels([*edges, *zip(range(len(rows)), range(len(rows)))])
    for i, (doc_id, _) in enumerate(rows):
        member_ids = [rows[j][0] for j in labels if labels[j] == labels[i]]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, len(shingle_sets[i]), min_id, doc_id == min_id


def make_random_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


@pytest.mark.parametrize("size", [40, 1000, 100_000])
def test_jaccard_estimate_is_unbiased(size):
    estimates = []
    for seed in range(30):
        hashes = make_random_hashes(seed, size * 5 // 4)
        left, right = hyperminhash.registers([hashes[:size], hashes[-size:]])
        estimates.extend(
            hyperminhash.estimate_jaccard(left, size, right[None], np.array([size]))
        )
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.02)


def test_expected_collisions_match_observed_for_disjoint_sets():
    sketches = hyperminhash.registers(
        [make_random_hashes(seed, 3000) for seed in range(400)]
    )
    collisions = sum((sketches[:i] == sketches[i]).sum() for i in range(400))
    expected = hyperminhash.expected_collisions(3000, np.array([3000]))[0]
    assert collisions / (400 * 399 / 2) == pytest.approx(expected, rel=0.1)


def test_register_encodes_leading_zeros_and_mantissa():
    bucket_7_hash = 7 << 48 | 0b0001_1010000000 << 34
    (sketch,) = hyperminhash.registers(
        [np.array([bucket_7_hash, bucket_7_hash | 1 << 47], np.uint64)]
    )
    assert np.flatnonzero(sketch).tolist() == [7]
    assert sketch[7] == (3 + 1) << 10 | 0b1010000000


def test_handles_thresholds_transitive_matches_short_texts_and_edge_cases(spark):
    chain = [generate_text(1, 200)]
    for step in range(6):
        chain.append(replace_random_words(chain[-1], 2, step))
    words = [f"w{i}" for i in range(102)]
    rows = [
        *make_edge_case_rows(),
        *enumerate(reversed(chain)),
        (10, " ".join(words)),
        (11, " ".join(words[:87])),
        (12, " ".join(words[16:])),
        (20, "Two words"),
        (21, "two\n WORDS "),
        (22, "two"),
        (23, "É x"),
        (24, "é x"),
        (None, generate_text(9008, 50)),
    ]
    expected = list(brute_force(rows, STRICT_SIMILARITY))
    assert {
        (11, 85, 10, False),
        (12, 84, 12, True),
        (21, 1, 20, False),
        (6, 198, 0, False),
    } <= set(expected)
    assert_rows(
        near_duplicate_classes(documents(spark, rows), STRICT_SIMILARITY), expected
    )


def test_finds_all_matches_in_oversized_buckets(spark, no_broadcast):
    base = generate_text(1, 120)
    boilerplate = generate_text(2, 80)
    outliers = [replace_random_words(base, 3, 100 + i) for i in range(15)]
    texts = [
        *[replace_random_words(base, i % 3, i) for i in range(60)],
        *outliers,
        *[
            replace_random_words(text, 1, 200 + i)
            for i, text in enumerate(outliers[:8])
        ],
        *[f"{boilerplate} {generate_text(300 + i, 4 + i)}" for i in range(30)],
    ]
    rows = list(enumerate(reversed(texts)))
    assert_rows(
        near_duplicate_classes(documents(spark, rows), STRICT_SIMILARITY, 4),
        brute_force(rows, STRICT_SIMILARITY),
    )


def test_finds_isolated_pairs_in_large_candidate_group(spark):
    # All texts share one LSH band, so they form a single group in which random tiling misses most pairs.
    originals = [
        f"{generate_text(1, 60)} {generate_text(100 + i, 40)}" for i in range(40)
    ]
    texts = [
        *originals,
        *[replace_random_words(text, 1, i) for i, text in enumerate(originals)],
    ]
    shingle_sets = hyperminhash.hashed_shingles(pa.array(texts), 3)
    rows = zip(
        range(80),
        map(len, shingle_sets),
        texts,
        map(bytes, hyperminhash.registers(shingle_sets)),
        [[0]] * 80,
    )
    nodes_df = make_df(
        spark,
        "node long, n_shingles long, text string, registers binary, bands array<long>",
        rows,
    )
    members_df = nodes_df.selectExpr(
        "0L AS group", "node", "n_shingles", "80 AS agreement"
    )
    components_df = find_group_components(
        members_df, nodes_df.drop("n_shingles"), STRICT_SIMILARITY, 4
    )
    assert_rows(components_df, [(node, node % 40) for node in range(80)])


def get_classes_and_replication_count(spark, texts, block_size):
    """Return the near-duplicate clusters and the total number of text replicas sent to tiles."""
    with mock.patch.object(
        near_links, "_verify", wraps=near_links._verify
    ) as verify_spy:
        clusters_df = near_duplicate_classes(
            documents(spark, enumerate(texts)), STRICT_SIMILARITY, block_size
        )
    return clusters_df, sum(call.args[0].count() for call in verify_spy.call_args_list)


@pytest.mark.parametrize("edits", [2, 5])
def test_large_cluster_is_connected_with_two_replicas_per_text(spark, edits):
    # With five edits, a variant matches the original but rarely any other variant.
    texts = [
        *[replace_random_words(generate_text(1, 200), edits, i) for i in range(3999)],
        generate_text(1, 200),
    ]
    clusters_df, num_replicas = get_classes_and_replication_count(spark, texts, 128)
    assert (
        clusters_df.filter("component_id = 0").count() == 4000
        and num_replicas <= 2.1 * 4000
    )


def test_replication_of_templated_texts_is_bounded_regardless_of_group_count(spark):
    rng = Random(0)
    labels = [generate_text(field, 11) for field in range(40)]
    forms = [
        " ".join(f"{label} {rng.choice('abcd')}" for label in labels)
        for _ in range(240)
    ]
    texts = [*forms, *[replace_random_words(form, 12, 0) for form in forms[:16]]]
    clusters_df, num_replicas = get_classes_and_replication_count(spark, texts, 32)
    assert_rows(clusters_df, brute_force(list(enumerate(texts)), STRICT_SIMILARITY))
    # Per text: two random tiles, one per block of remaining texts, and one for the main component's block.
    assert num_replicas <= 256 * (2.1 + 256 / 32 + 1)


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    base = generate_text(1, 300)
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            (3, base),
            (2, replace_random_words(base, 1, 0)),
            (2, replace_random_words(base, 1, 1)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = [2, 9001, 9002, 9003, 9004, 9005, 9006, 9007, 9007, None, None, -5]
    assert_rows(deduplicated_df.select("doc_id"), zip(expected_ids))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir, sample_rows):
    assert_rows(
        queries.near_duplicates(spark, data_dir),
        brute_force(sample_rows, STRICT_SIMILARITY),
    )
