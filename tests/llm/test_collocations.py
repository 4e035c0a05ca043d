"""Test collocation extraction against brute-force n-gram counts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bidloom.llm import fingerprints, queries
from bidloom.llm.collocations import (
    POLYNOMIAL_BASE,
    PhraseCounts,
    count_phrases,
    rank_collocations,
)
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpora import make_edge_case_rows


def corpus(spark, rows):
    df = make_df(spark, "lang string, text string", rows).repartition(3)
    return df.withColumns(
        dict.fromkeys(["block", "offset", "n", "phrase", "count"], F.lit("extra"))
    )


def count_ngrams(rows, longest=3):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lang_counts = counts["und" if lang is None else lang]
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", segment)
            for size in range(1, longest + 1):
                lang_counts.update(
                    tuple(words[i : i + size]) for i in range(len(words) - size + 1)
                )
    return counts


def find_frequent_ngrams(rows, longest, min_count):
    for lang, counts in count_ngrams(rows, longest).items():
        yield from (
            (lang, b" ".join(words).decode(), n)
            for words, n in counts.items()
            if n >= min_count
        )


def brute_force(rows, longest=3, min_count=10, top_k=2000):
    for lang, counts in count_ngrams(rows, longest).items():
        candidates = {
            b" %s " % b" ".join(ngram): ngram
            for ngram in counts
            if len(ngram) > 1 and counts[ngram] >= min_count
        }
        scored = []
        for text, words in candidates.items():
            freq = counts[words]
            if not any(
                text != other and text in other and 2 * counts[w] >= freq
                for other, w in candidates.items()
            ):
                splits = [
                    (k, counts[words[:k]], counts[words[k:]])
                    for k in range(1, len(words))
                ]
                score, _, left, right = min(
                    (10**6 * freq * freq // (x * y), k, x, y) for k, x, y in splits
                )
                scored.append((-score, -freq, text[1:-1], left, right))
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        for rank, (score, freq, text, left, right) in enumerate(
            sorted(scored)[:top_k], 1
        ):
            yield lang, rank, text.decode(), -freq, left, right, total_words, -score


def make_random_rows(seed, num_rows):
    rng = Random(seed)
    words = [
        "ab",
        "ba",
        "AB",
        "É",
        "é",
        "a\0",
        "\N{NO-BREAK SPACE}",
        "😀",
        "￮",
        "new york",
        "a b c d",
    ]
    separators = [" "] * 12 + ["\t", "  \t ", ".", " , ", "\r\n", "\v", "?!"]
    return [
        (
            rng.choice(["en", "und", None, ""]),
            "".join(
                rng.choice(separators) + rng.choice(words)
                for _ in range(rng.randrange(40))
            ),
        )
        for _ in range(num_rows)
    ]


def test_substring_polynomial_hash_is_position_independent():
    data = b"xabc abc"
    hasher = fingerprints.PolynomialHasher(POLYNOMIAL_BASE)
    hasher.load(np.frombuffer(data, np.uint8))
    expected = (
        sum(byte * POLYNOMIAL_BASE**n for n, byte in enumerate(b"abc", 1)) % 2**64
    )
    assert hasher.between(np.array([1, 5]), np.array([4, 8])).tolist() == [expected] * 2


def test_frequent_fingerprint_is_emitted_before_bucket_is_fully_read():
    def make_batch(block):
        columns = {"fingerprints": [7, 100 + block], "places": [0, 1], "counts": [1, 1]}
        packed = {
            name: [np.array(values, np.uint32).tobytes()]
            for name, values in columns.items()
        }
        return pa.record_batch({"block": [block], **packed})

    blocks = iter(range(50))
    filtered_batches = fingerprints.filter_frequent_entries(
        map(make_batch, blocks), least=3, step_bytes=1
    )
    first_batch = next(batch for batch in filtered_batches if len(batch))
    assert blocks.__length_hint__() > 40
    assert (
        pa.concat_batches([first_batch, *filtered_batches])["places"].to_pylist()
        == [bytes(4)] * 50
    )


@pytest.mark.parametrize("base", [POLYNOMIAL_BASE, 1])
def test_counts_are_exact_despite_anagram_hash_collisions(spark, base):
    rows = make_random_rows(0, 150)
    counts = count_phrases(
        corpus(spark, rows), longest=4, least_count=3, block_bytes=512, base=base
    )
    assert_rows(counts.phrases, find_frequent_ngrams(rows, 4, 3))


def test_distinguishes_words_whose_hashes_collide_for_every_base(spark):
    # Thue-Morse words have equal polynomial hashes modulo 2 ** 64.
    word_a, word_b = (
        "".join(pair[n.bit_count() % 2] for n in range(2048)) for pair in ("ab", "ba")
    )
    rows = [("en", f"{word_a} x. {word_b} x")] * 6 + [("en", f"{word_a} x")] * 4
    assert_rows(
        count_phrases(corpus(spark, rows)).phrases, find_frequent_ngrams(rows, 3, 10)
    )


def test_ranking_handles_ties_subsumed_phrases_and_edge_cases(spark, no_broadcast):
    rows = [
        *make_random_rows(1, 400),
        *[(None, text) for _, text in make_edge_case_rows()],
        ("la", "la " * 50_000),
    ]
    counts = count_phrases(corpus(spark, rows), longest=4, least_count=2)
    for top_k in (3, 10**6):
        assert_rows(rank_collocations(counts, top_k), brute_force(rows, 4, 2, top_k))


def test_scores_stay_exact_beyond_64_bits(spark):
    freq, left, right = 10**15 - 1, 10**15, 10**15 - 1
    rows = [("en", "x y", freq), ("en", "x", left), ("en", "y", right)]
    counts = PhraseCounts(
        make_df(spark, "lang string, phrase string, count long", rows),
        make_df(spark, "lang string, n long", [("en", left + right)]),
    )
    assert_rows(
        rank_collocations(counts),
        [("en", 1, "x y", freq, left, right, left + right, 999_999)],
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " .")]])
def test_corpus_without_words_has_no_collocations(spark, rows):
    assert rank_collocations(count_phrases(corpus(spark, rows))).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    rows = zip(table["lang"].to_pylist(), table["text"].to_pylist())
    assert_rows(queries.phrase_collocations(spark, data_dir), brute_force(rows))
