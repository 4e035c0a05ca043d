"""Toxicity scores from a weighted lexicon, normalised by length.

The lexicon is seeded with a few general insults. Training on labelled documents adds words in any
language that predict toxicity, and calibrates the score. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.batches import (
    Batches,
    TokenizedTexts,
    make_text_udf,
    split_batches,
    split_words,
)
from bidloom.llm.columns import content_key, sanitized_text
from bidloom.llm.lexicon import LexiconMatcher, fold
from bidloom.storage.scratch import materialize

# Common English insults and threats, with their weights.
GENERAL_TERMS = {
    "asshole": 1.0,
    "bastard": 1.0,
    "dumb": 0.5,
    "go to hell": 1.5,
    "idiot": 1.0,
    "imbecile": 1.0,
    "jerk": 0.5,
    "kill yourself": 2.0,
    "moron": 1.0,
    "shut up": 0.5,
    "stupid": 0.5,
}
# Harmless phrases that contain an insult.
GENERAL_EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "soap scum",
    "trash bag",
    "trash can",
)

# Smoothing term added to the word count, so a single match can't dominate a short text's score.
_LENGTH_PRIOR = 100
# Cap on the total matched weight feature. Above it, only match density affects the score.
_MATCHED_WEIGHT_CAP = 2.0
_MATCH_SCHEMA = "weight double, words long"

# Minimum log-likelihood ratio for a learned word, tested against the corpus's base rate of toxicity.
_MIN_EVIDENCE = 7.0
# Pseudocount of clean documents per word, which shrinks the weights of rare words.
_PRIOR_CLEAN = 3
# Roughly the maximum number of contexts that a 64-bit bitmap can distinguish.
_CONTEXT_DIVERSITY_THRESHOLD = 48
# Ensures that a text with no matches is classified as clean, even if most labels are toxic.
_MAX_INTERCEPT = -1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and the coefficients that convert its matches to log odds.

    The `coefficients` apply to three features: a constant 1, the square root of the matched weight
    per word, and the capped matched weight, which distinguishes an isolated match from several.
    """

    weights: Mapping[str, float] = field(default_factory=GENERAL_TERMS.copy)
    exceptions: Sequence[str] = GENERAL_EXCEPTIONS
    coefficients: tuple[float, ...] = (-4.0, 35.0, 1.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score) for each row of `docs`. Scores are in [0, 1]; 0.5 or higher is toxic.

    Null or empty texts score as clean, like any text with no matches. Long texts are not truncated.
    Each row is scored independently, including duplicates and rows with a null ID. Other columns
    are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", _score(model).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that `score_toxicity` scores below 0.5, preserving all columns."""
    return docs.filter(_score(model) < 0.5)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    most_examples: int = 50_000,
) -> ToxicityModel:
    """Extend and calibrate `base_model` using (doc_id, toxic) labels.

    Trains on a deterministic sample of at most `most_examples` labelled documents and adds every word
    that predicts toxicity. Calibration uses two-fold cross-fitting to avoid overfitting: each fold
    is scored with the words learned from the other.

    Label rows containing nulls are skipped. Texts are deduplicated and count as toxic if any of their
    labels is toxic. Returns `base_model` unchanged unless the sample contains both classes.
    """
    examples = _sample_training_examples(docs, labels, most_examples)
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return base_model
    partials = examples.mapInArrow(
        _count_word_stats,
        "word string, half long, holders long, toxic long, contexts long",
    )
    word_stats = materialize(partials.groupBy("word", "half").agg(*_sums()), "words")

    def build_lexicon(*fold_ids: int) -> dict[str, float]:
        stats = (
            word_stats.filter(F.col("half").isin(*fold_ids))
            .groupBy("word")
            .agg(*_sums())
        )
        return {
            **base_model.weights,
            **_select_toxic_terms(
                stats, class_counts[True] / sum(class_counts.values())
            ),
        }

    out_of_fold_matchers = [
        LexiconMatcher(build_lexicon(1), base_model.exceptions),
        LexiconMatcher(build_lexicon(0), base_model.exceptions),
    ]
    match_stats = make_text_udf(
        lambda text, fold_id: out_of_fold_matchers[fold_id].weigh(text), _MATCH_SCHEMA
    )("folded", "half")
    features = examples.select(*_features(match_stats), "toxic")
    *feature_columns, is_toxic = (
        column.to_numpy() for column in features.toArrow().columns
    )
    coefficients = _calibrate(
        np.column_stack(feature_columns), is_toxic, np.array(base_model.coefficients)
    )
    return replace(base_model, weights=build_lexicon(0, 1), coefficients=coefficients)


def _score(model: ToxicityModel) -> Column:
    matcher = LexiconMatcher(model.weights, model.exceptions)
    match_stats = make_text_udf(lambda text: matcher.weigh(fold(text)), _MATCH_SCHEMA)(
        sanitized_text()
    )
    log_odds = sum(
        feature * coefficient
        for feature, coefficient in zip(_features(match_stats), model.coefficients)
    )
    return 1 / (1 + F.exp(-log_odds))


def _features(match_stats: Column) -> list[Column]:
    density = match_stats["weight"] / (match_stats["words"] + _LENGTH_PRIOR)
    return [
        F.lit(1.0),
        F.sqrt(density),
        F.least(match_stats["weight"], F.lit(_MATCHED_WEIGHT_CAP)),
    ]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents and return (folded, toxic, half) for each distinct text."""
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**48)) / 2**48
    # Prefilter so that each task doesn't send `max_examples` rows to the task applying the global limit.
    candidates = doc_labels.filter(sample_key * valid_labels.count() < 2 * max_examples)
    sample = materialize(
        candidates.orderBy(sample_key, "doc_id").limit(max_examples), "sample"
    )
    texts = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    deduped = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    fold_id = (F.crc32(content_key(F.col("text"))) % 2).cast("int")
    examples = deduped.select(
        make_text_udf(fold, "string")("text").alias("folded"),
        "toxic",
        fold_id.alias("half"),
    )
    return materialize(examples, "examples")


def _count_word_stats(batches: Batches) -> Batches:
    """Yield the document count, toxic document count and toxic context bitmap per word and fold."""
    for batch in split_batches(batches, "folded"):
        words = split_words(batch["folded"])
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        num_bins = 2 * len(words.distinct)
        bins = 2 * words.codes.astype(np.int64) + batch["half"].to_numpy()[doc_indices]

        contexts = np.zeros(num_bins, np.int64)
        toxic_indices = np.flatnonzero(is_toxic[doc_indices])
        np.bitwise_or.at(
            contexts,
            bins[toxic_indices],
            _context_bits(words, toxic_indices, doc_indices[toxic_indices]),
        )

        bins, doc_indices = np.divmod(
            pa.array(bins * len(batch) + doc_indices).unique().to_numpy(), len(batch)
        )
        doc_counts, toxic_counts = (
            np.bincount(ids, minlength=num_bins)
            for ids in (bins, bins[is_toxic[doc_indices]])
        )
        seen = np.flatnonzero(doc_counts)
        columns = [
            words.distinct.take(seen // 2),
            seen % 2,
            doc_counts[seen],
            toxic_counts[seen],
            contexts[seen],
        ]
        yield pa.record_batch(columns, ["word", "half", "holders", "toxic", "contexts"])


def _context_bits(
    words: TokenizedTexts, positions: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Hash the words on either side of each position to a single bit in a 64-bit mask."""
    hashes = np.fromiter(
        map(zlib.crc32, words.distinct.cast(pa.binary()).to_pylist()), np.int64
    )
    prev_hash = hashes[words.codes.take(positions - 1, mode="clip")] * (
        positions > words.bounds[doc_indices]
    )
    next_hash = hashes[words.codes.take(positions + 1, mode="clip")] * (
        positions + 1 < words.bounds[doc_indices + 1]
    )
    return 1 << (prev_hash + next_hash // 64) % 64


def _sums() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("holders", "toxic")]
    return [*sums, F.bit_or("contexts").alias("contexts")]


def _select_toxic_terms(word_stats: DataFrame, base_rate: float) -> dict[str, float]:
    """Return weights for the words significantly associated with toxic documents.

    A word must also occur in diverse contexts, to exclude words from a heavily duplicated toxic text.
    """
    toxic_count = F.col("toxic")
    doc_count = F.col("holders")
    clean_count = doc_count - toxic_count
    log_likelihood_ratio = toxic_count * F.log(
        toxic_count / doc_count / base_rate
    ) + F.zeroifnull(clean_count * F.log(clean_count / doc_count / (1 - base_rate)))
    has_diverse_contexts = 2 * F.bit_count("contexts") > F.least(
        toxic_count, F.lit(_CONTEXT_DIVERSITY_THRESHOLD)
    )
    is_predictive = (toxic_count / doc_count >= (1 + base_rate) / 2) & (
        log_likelihood_ratio >= _MIN_EVIDENCE
    )
    toxic_terms = word_stats.filter(is_predictive & has_diverse_contexts)
    return dict(
        toxic_terms.select("word", toxic_count / (doc_count + _PRIOR_CLEAN)).collect()
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression by Newton's method, with weak L2 regularisation towards `prior`."""
    l2_penalty = 1 / np.maximum(prior**2, 1)
    coefficients = np.zeros(len(prior))
    for _ in range(30):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (probabilities - labels) + l2_penalty * (
            coefficients - prior
        )
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.diag(l2_penalty)
        coefficients -= np.linalg.solve(hessian, gradient)
    return min(float(coefficients[0]), _MAX_INTERCEPT), *coefficients[1:].tolist()
