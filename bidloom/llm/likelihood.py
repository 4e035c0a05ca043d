"""Score documents by their marginal probability under a subword unigram model.

The vocabulary is fixed and comes from an existing tokenizer. Its scores weight all segmentations of
a text (see `lattice`), and can be used as is or re-estimated on the corpus. A smoothed word unigram
model provides a baseline score.

Texts are tokenized on ASCII whitespace with A-Z lowercased, and each gets one end-of-text token.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.batches import Batches, split_batches, split_words
from bidloom.llm.columns import sanitized_text
from bidloom.llm.lattice import Lattice, Vocabulary
from bidloom.operators.joins import lookup_join
from bidloom.storage.scratch import materialize

# End-of-text token. Words are never empty, so the empty string is a safe sentinel.
END = ""

_SMOOTHING_PSEUDOCOUNT = 0.1
_COMMON_WORD_BYTES = 32


def count_tokens(docs: DataFrame) -> DataFrame:
    """Count every token in `docs`, including `END`, and return (word, count) as a scratch table."""
    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        _count, "word string, count long"
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "counts"
    )


def reestimate_scores(
    vocabulary: Vocabulary, counts: DataFrame, passes: int
) -> Vocabulary:
    """Re-estimate piece scores from all token counts using expectation maximisation (EM)."""
    adapted = vocabulary
    for _ in range(passes):
        expected = counts.mapInArrow(
            partial(_compute_expected_counts, vocabulary=adapted),
            "piece long, uses double",
        )
        totals = expected.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        piece_counts = np.zeros(len(vocabulary.scores))
        piece_counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
        adapted = vocabulary.reweighted(piece_counts)
    return adapted


def score_likelihood(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    passes: int = 2,
    max_broadcast_words: int = 10**6,
) -> DataFrame:
    """Return (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity) per row.

    Both models are trained on the rows where `held_out` is false or null. `score` is the log10
    probability of the text and its end-of-text token, marginalised over all segmentations, after
    `passes` iterations of `reestimate_scores`. `perplexity` is per token. `base_score` is the log10
    probability under the word unigram model with add-0.1 smoothing. `n_known` counts the tokens seen
    in training.

    Short words with a relative frequency of at least 1 / `max_broadcast_words` are broadcast, which
    caps their number at that value. All other words get their counts through a join. The result does
    not depend on this threshold.

    A null or empty text is scored as just the end-of-text token, and texts and words are never
    truncated. Every row is counted and scored separately, including duplicates and rows with a null
    id. Other columns are ignored. With no training rows, `base_score` is 0 and the vocabulary's scores
    are unchanged.
    """
    texts = docs.select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        sanitized_text().alias("text"),
    )
    counts = count_tokens(texts.filter("NOT held_out"))
    num_tokens, num_distinct = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    is_common = (F.col("count") >= num_tokens / max_broadcast_words) & (
        F.octet_length("word") <= _COMMON_WORD_BYTES
    )
    common_counts = (
        counts.filter(is_common | (F.col("word") == END)).toArrow().combine_chunks()
    )
    score_fn = partial(
        _score_batches,
        vocabulary=reestimate_scores(vocabulary, counts, passes),
        common=docs.sparkSession.sparkContext.broadcast(common_counts),
    )
    schema = texts.drop("text").schema.toDDL()
    schema += (
        ", n_tokens long, known long, gain double, score double, rare array<string>"
    )
    scored = texts.mapInArrow(score_fn, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
    scored = materialize(scored, "scored")
    rare_word_stats = (
        lookup_join(
            scored.select("row", F.explode("rare").alias("word")),
            counts,
            "word",
            "inner",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(1 + F.col("count") / _SMOOTHING_PSEUDOCOUNT)).alias(
                "rare_gain"
            ),
        )
    )
    # A token's baseline score is the log probability of an unseen token plus a count-dependent gain.
    unseen_log_prob = math.log10(
        _SMOOTHING_PSEUDOCOUNT
        / (num_tokens + _SMOOTHING_PSEUDOCOUNT * (num_distinct + 1))
    )
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(num_tokens).cast("long").alias("train_tokens"),
        (
            F.col("n_tokens") * unseen_log_prob
            + F.col("gain")
            + F.zeroifnull("rare_gain")
        ).alias("base_score"),
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def _count(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        words = split_words(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )
        yield pa.record_batch(
            {"word": pa.array([END], words.distinct.type), "count": [len(batch)]}
        )


def _compute_expected_counts(batches: Batches, vocabulary: Vocabulary) -> Batches:
    lattice = None
    expected_counts = np.zeros(len(vocabulary.scores))
    for batch in split_batches(batches, "word"):
        lattice = lattice or Lattice(vocabulary)
        is_end = pc.equal(batch["word"], END)
        words = batch.filter(pc.invert(is_end))
        expected_counts += lattice.expected_uses(
            words["word"], words["count"].to_numpy()
        )
        expected_counts[-1] += batch["count"].filter(is_end).to_numpy().sum()
    piece_ids = np.flatnonzero(expected_counts)
    yield pa.record_batch({"piece": piece_ids, "uses": expected_counts[piece_ids]})


def _score_batches(
    batches: Batches, vocabulary: Vocabulary, common: Broadcast
) -> Batches:
    lattice = None
    for batch in split_batches(batches, "text"):
        lattice = lattice or Lattice(vocabulary)
        words = split_words(pc.ascii_lower(batch["text"]))
        log_probs = (
            words.sum_per_text(lattice.log_probabilities(words.distinct))
            + vocabulary.scores[-1]
        )
        common_indices = pc.index_in(words.distinct, value_set=common.value["word"])
        word_counts = common.value["count"].take(common_indices).fill_null(0).to_numpy()
        end_count = (
            common.value["count"]
            .filter(pc.equal(common.value["word"], END))
            .to_numpy()
            .sum()
        )
        rare_positions = np.flatnonzero((word_counts == 0)[words.codes])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": np.diff(words.bounds) + 1,
                "known": words.sum_per_text(np.sign(word_counts)) + np.sign(end_count),
                "gain": words.sum_per_text(_smoothed_log_count(word_counts))
                + _smoothed_log_count(end_count),
                "score": log_probs / math.log(10),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_positions, words.bounds),
                    words.distinct.take(words.codes[rare_positions]),
                ),
            }
        )


def _smoothed_log_count(count: np.ndarray) -> np.ndarray:
    return np.log10(1 + count / _SMOOTHING_PSEUDOCOUNT)
