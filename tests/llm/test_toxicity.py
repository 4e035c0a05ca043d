"""Tests for lexicon matching and training the toxicity model from labels. All insults are synthetic."""

from __future__ import annotations

import math
import zlib
from itertools import islice, product
from random import Random

import pytest
from pyspark.sql import functions as F

from bidloom.llm import queries
from bidloom.llm.lexicon import LexiconMatcher, fold
from bidloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    train_toxicity_model,
    score_toxicity,
)
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def labels(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You 1D10T!!", "you idiot"),
        ("m0r0n, $tup!d; dumb$$$ a$$", "moron stupid dumb ass"),
        (
            "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}d\N{ZERO WIDTH SPACE}ｉｏｔ",
            "idiot",
        ),
        ("Room 455\n\tcosts $5 — Café_X", "room 455 costs 5 café x"),
    ],
)
def test_fold_normalizes_text(text, folded):
    assert fold(text) == folded


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("rat rat", 2),
        ("pirate rate", 0),
        ("a lab rat and a rat", 1),
        ("dirty rat", 5),
        ("dirty lab rat race", 0),
        ("", 0),
    ],
)
def test_matches_whole_words_unless_contained_in_longer_phrase(text, weight):
    matcher = LexiconMatcher({"rat": 1, "Dirty rat": 5}, ["lab rat", "rat race"])
    assert matcher.weigh(text) == (weight, len(text.split()))


def test_score_is_length_normalized_and_edge_case_rows_are_not_flagged(spark):
    insults = "You id10t, you m0ron."
    docs = documents(
        spark,
        [
            (1, insults),
            (2, insults + generate_text(2, 3000)),
            (3, "A knee-jerk reply."),
            *make_edge_case_rows(),
        ],
    )
    scores = score_toxicity(docs, ToxicityModel()).collect()
    assert len(scores) == 3 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert [row.doc_id for row in scores if row.score >= 0.5] == [1]
    assert_rows(
        drop_toxic(docs, ToxicityModel()), docs.filter("doc_id IS DISTINCT FROM 1")
    )


def naive_score(words, model):
    """Compute a reference score by checking every word span, ignoring matches nested in longer ones."""
    phrase_weights = {**model.weights, **dict.fromkeys(model.exceptions, 0.0)}
    matches = {
        (start, end): phrase_weights[" ".join(words[start:end])]
        for end in range(len(words) + 1)
        for start in range(end)
        if " ".join(words[start:end]) in phrase_weights
    }
    nested_spans = {
        (a, b)
        for a, b in matches
        for c, d in matches
        if c <= a and b <= d and (a, b) != (c, d)
    }
    weight = sum(matches[span] for span in matches.keys() - nested_spans)
    features = 1, math.sqrt(weight / (len(words) + 100)), min(weight, 2)
    return 1 / (1 + math.exp(-math.sumprod(features, model.coefficients)))


def test_obfuscated_overlapping_phrases_match_reference_scores(spark):
    rng = Random(0)
    spellings = {
        "rat": ["RAT", "r4t", "r@t", "r\N{CYRILLIC SMALL LETTER A}t"],
        "toad": ["t0ad", "70ad", "to\N{ZERO WIDTH SPACE}ad"],
        "slime": ["$l1m3", "ｓｌｉｍｅ"],
        "old": ["0ld"],
        "pirate": [],
    }
    phrases = [
        " ".join(rng.choices(list(spellings), k=rng.randint(1, 4))) for _ in range(30)
    ]
    weights = {phrase: rng.uniform(0.1, 1) for phrase in phrases[:22]}
    model = ToxicityModel(
        weights, [phrase for phrase in phrases[22:] if " " in phrase], (-2.0, 6.0, 0.5)
    )
    texts = [rng.choices(list(spellings), k=rng.randrange(40)) for _ in range(300)]

    def obfuscate(word):
        return rng.choice([word, *spellings[word]]) + rng.choice(
            [" ", ", ", "\n", " - ", "! "]
        )

    docs = documents(
        spark, [(n, "".join(map(obfuscate, words))) for n, words in enumerate(texts)]
    )
    assert_rows(
        score_toxicity(docs, model),
        enumerate(naive_score(words, model) for words in texts),
    )


def test_learns_toxic_terms_weighted_by_smoothed_precision(spark):
    rng = Random(0)
    slurs = list(map("".join, islice(product("bcdfghjkwx", repeat=5), 25_000)))
    toxic_texts = [" ".join(rng.sample(slurs, len(slurs))) for _ in range(8)]
    rows = list(
        enumerate(
            [
                *toxic_texts,
                f"{generate_text(0, 20)} {slurs[0]}",
                *[generate_text(n, 20) for n in range(1, 72)],
            ]
        )
    )
    labels_df = labels(spark, [(n, int(n < 8)) for n in range(80)])
    weights = train_toxicity_model(
        documents(spark, rows), labels_df, ToxicityModel({}, ())
    ).weights
    # A few words are missed because their contexts map to too few of the 64 context buckets.
    assert len(weights) > 24_900
    assert weights.items() <= {
        (word, 8 / (8 + 3 + (word == slurs[0]))) for word in slurs
    }


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    original_labels = (
        queries.read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    flipped_labels = [
        (n, toxic ^ (zlib.crc32(str(n).encode()) % 5 == 0))
        for n, toxic in original_labels
    ]
    labels(spark, flipped_labels).write.parquet(str(tmp_path / "labels.parquet"))
    queries.read_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert flipped_labels != original_labels
    assert_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, data_dir),
    )


def test_learns_toxic_terms_in_unknown_language(spark):
    rng = Random(0)
    slurs = ["grobnik", "flarg", "snerkö"]
    rows = [
        (n, " ".join([generate_text(n, 80), *rng.choices(slurs, k=3 * (n % 5 == 0))]))
        for n in range(400)
    ]
    label_rows = [
        *[(n, int(n % 5 == 0)) for n in range(300)],
        (0, 1),
        (None, 1),
        (7, None),
        (9001, 0),
        (9006, 0),
    ]
    docs = documents(spark, [*rows, *make_edge_case_rows(), (500, "GR0BN1K fl@rg")])
    model = train_toxicity_model(docs, labels(spark, label_rows), most_examples=250)
    assert set(slurs) <= set(model.weights)
    flagged = score_toxicity(docs, model).filter("score >= 0.5").select("doc_id")
    assert_rows(flagged, zip([*range(0, 400, 5), 500]))


def test_training_returns_initial_model_when_a_class_is_missing(spark):
    docs = documents(spark, [(1, "text")])
    assert train_toxicity_model(docs, labels(spark, [(1, 0)])) == ToxicityModel()
    assert train_toxicity_model(docs.limit(0), labels(spark, [])) == ToxicityModel()
    assert score_toxicity(docs.limit(0), ToxicityModel()).isEmpty()
    assert score_toxicity(docs, ToxicityModel({}, ())).first().score < 0.5


def test_majority_toxic_labels_do_not_flag_unmatched_texts(spark):
    docs = documents(spark, [(n, generate_text(n, 9)) for n in range(20)])
    model = train_toxicity_model(
        docs, labels(spark, [(n, int(n > 1)) for n in range(20)])
    )
    assert drop_toxic(docs, model).count() == 20


def test_held_out_accuracy(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, input_dir).filter("held_out")
    labelled = scores.join(queries.read_table(spark, input_dir, "labels"), "doc_id")
    positive_rate = dict(labelled.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert positive_rate[1] > 0.9 and positive_rate[0] < 0.01
