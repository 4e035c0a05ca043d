"""Test lattice likelihoods against exhaustive segmentation, and the unigram baseline against direct counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bidloom.llm import queries
from bidloom.llm.lattice import Lattice, Vocabulary
from bidloom.llm.likelihood import reestimate_scores, count_tokens, score_likelihood
from tests.compare import assert_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
)

PIECES = [" ", "a", "b", "ab", "ba", " a", "aba", "é", " ka", "lo", "mi"]
TOY_VOCABULARY = Vocabulary.from_scores(
    {piece.encode(): -1.0 - rank / 3 for rank, piece in enumerate(PIECES)}
)
SCORES = dict(zip(TOY_VOCABULARY.pieces, TOY_VOCABULARY.scores))


def enumerate_segmentations(data: bytes):
    if not data:
        yield []
    for size in range(1, min(len(data), 3) + 1):
        if data[:size] in SCORES:
            yield from (
                [data[:size], *rest] for rest in enumerate_segmentations(data[size:])
            )


def forward_log_likelihood(data: bytes, scores=SCORES, longest=3) -> float:
    alpha = [0.0]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(0, end - longest), end)
            if data[start:end] in scores
        ]
        alpha.append(
            np.logaddexp.reduce(
                [alpha[start] + scores[data[start:end]] for start in starts]
            )
        )
    return alpha[-1]


def split_words(text):
    return (text or "").encode().lower().split()


def compute_unigram_baseline(rows, held_out):
    tokens = [[*split_words(text), "end"] for _, text in rows]
    counts = Counter(
        token
        for doc_tokens, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in doc_tokens
    )
    total = counts.total()
    for (doc_id, _), doc_tokens, is_held_out in zip(rows, tokens, held_out):
        score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in doc_tokens
        )
        yield doc_id, is_held_out, len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), total, score


def test_probabilities_and_expected_counts_match_sum_over_all_segmentations():
    words = ["abab", "a", "kalomi", "xéaba", "ababababa"]
    counts = np.array([3, 1, 2, 5, 1])
    log_probs, expected_counts = [], Counter()
    for word, count in zip(words, counts):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        path_probs = [math.exp(sum(map(SCORES.get, path))) for path in paths]
        log_probs.append(math.log(sum(path_probs)))
        for path, prob in zip(paths, path_probs):
            for piece in path:
                expected_counts[piece] += count * prob / sum(path_probs)
    lattice = Lattice(TOY_VOCABULARY)
    assert lattice.log_probabilities(pa.array(words)) == pytest.approx(log_probs)
    assert lattice.expected_uses(pa.array(words), counts)[:-1] == pytest.approx(
        [expected_counts[p] for p in TOY_VOCABULARY.pieces]
    )


@pytest.mark.parametrize("common_words", [50, 10**6])
def test_edge_case_scores_match_forward_algorithm_over_full_text(
    spark, no_broadcast, common_words
):
    rows = [
        *make_edge_case_rows(),
        *[(i, generate_text(i, 30).title()) for i in range(20)],
    ]
    held_out = [doc_id is not None and doc_id % 4 == 0 for doc_id, _ in rows]
    normalized_texts = [
        b"".join(b" " + word for word in split_words(text)) for _, text in rows
    ]
    scores = [
        float(forward_log_likelihood(data) + TOY_VOCABULARY.scores[-1]) / math.log(10)
        for data in normalized_texts
    ]
    expected = [
        (*row, score)
        for row, score in zip(compute_unigram_baseline(rows, held_out), scores)
    ]
    scored_df = score_likelihood(
        documents(spark, rows),
        TOY_VOCABULARY,
        F.col("doc_id") % 4 == 0,
        0,
        common_words,
    )
    assert_rows(scored_df.drop("perplexity"), expected)


def test_reestimation_preserves_pieces_and_improves_held_out_likelihood(spark):
    vocabulary = Vocabulary.from_sentencepiece(
        get_tokenizer_path(queries.LATTICE_VOCABULARY)
    )
    counts = count_tokens(
        documents(spark, [(i, generate_text(i, 200)) for i in range(50)])
    )
    models = [reestimate_scores(vocabulary, counts, passes) for passes in range(3)]
    held_out_scores = [
        Lattice(model).log_probabilities(pa.array(generate_text(99, 500).split())).sum()
        for model in models
    ]
    assert held_out_scores[0] < held_out_scores[1] < held_out_scores[2]
    assert models[2].pieces == vocabulary.pieces
    assert np.exp(models[2].scores).sum() == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_likelihood(
        documents(spark, [(1, "ab")]), TOY_VOCABULARY, F.lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0)
    assert row.score == pytest.approx(
        (forward_log_likelihood(b" ab") + TOY_VOCABULARY.scores[-1]) / math.log(10)
    )
    assert score_likelihood(
        documents(spark, []), TOY_VOCABULARY, F.lit(False)
    ).isEmpty()


def test_query_matches_reference_baseline_and_forward_algorithm(
    spark, data_dir, sample_rows
):
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in sample_rows]
    scored_rows = queries.subword_likelihood(spark, data_dir).collect()
    assert_rows(
        [row[:6] for row in scored_rows],
        compute_unigram_baseline(sample_rows, held_out),
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)

    initial_vocab = Vocabulary.from_sentencepiece(
        get_tokenizer_path(queries.LATTICE_VOCABULARY)
    )
    train_df = documents(
        spark,
        [row for row, is_held_out in zip(sample_rows, held_out) if not is_held_out],
    )
    adapted_vocab = reestimate_scores(
        initial_vocab, count_tokens(train_df.select("text")), passes=2
    )
    scores = dict(zip(adapted_vocab.pieces, adapted_vocab.scores))
    longest = max(map(len, adapted_vocab.pieces))
    score_word = cache(
        lambda word: forward_log_likelihood(b" " + word, scores, longest)
    )
    expected = [
        (
            doc_id,
            (sum(map(score_word, split_words(text))) + adapted_vocab.scores[-1])
            / math.log(10),
        )
        for doc_id, text in sample_rows
    ]
    assert_rows([(row.doc_id, row.score) for row in scored_rows], expected)
