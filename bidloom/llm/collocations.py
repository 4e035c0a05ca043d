"""Collocation mining using Rabin-Karp fingerprints.

Most n-grams in a corpus occur only once, so they are counted without being materialized as strings:

1. Normalize the texts and store them in numbered blocks of a few megabytes.
2. Fingerprint every n-gram using polynomial prefix hashes. Aggregate identical n-grams within a block
   into one entry with a pointer into the text.
3. Shuffle by fingerprint and keep the pointers of the frequent ones.
4. Cogroup the pointers with their blocks, extract the phrases and recount them as strings.
   Hash collisions can only inflate a fingerprint's count, so this final count is exact.

Even the most frequent phrase has only one entry per block, and no task holds all of them at once.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.llm import fingerprints
from bidloom.llm.batches import SLICE_BYTES, Batches, split_batches
from bidloom.llm.columns import sanitized_text
from bidloom.operators.joins import lookup_join
from bidloom.storage.scratch import materialize

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 10**6
POLYNOMIAL_BASE = 0x9E3779B97F4A7C15

_STRIPES_PER_MERGE = 64


class PhraseCounts(NamedTuple):
    """Frequent `phrases` as (lang, phrase, count), and total `words` per language as (lang, n)."""

    phrases: DataFrame
    words: DataFrame


def count_phrases(
    docs_df: DataFrame,
    longest: int = 3,
    least_count: int = 10,
    block_bytes: int = SLICE_BYTES,
    base: int = POLYNOMIAL_BASE,
) -> PhraseCounts:
    """Count phrases of 1 to `longest` words that occur at least `least_count` times within a `lang`.

    ASCII letters are lowercased. Texts are split into segments on `.,;:!?` and line breaks, and segments
    into words on spaces and tabs. Phrases never span segments, and occurrences may overlap. `block_bytes`
    limits the task size and `base` can be any odd number; neither affects the result.

    Null text is treated as empty, a null language defaults to "und", and texts are never truncated. Rows
    are not deduplicated. Ids and other columns are ignored, and empty input produces an empty result.
    """
    if min(longest, least_count, block_bytes) < 1 or base % 2 == 0:
        raise ValueError("lengths and counts must be positive, and the base odd")
    lang = F.make_valid_utf8(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    )
    texts_df = docs_df.select(
        lang.alias("lang"), F.concat(sanitized_text(), F.lit("\n")).alias("text")
    )
    assigned_df = texts_df.mapInArrow(
        partial(_assign_blocks, block_bytes=block_bytes),
        "block long, offset long, lang string, n long, text binary",
    )
    blocks_df = materialize(assigned_df, "blocks", "zstd")
    word_counts_df = materialize(
        blocks_df.groupBy("lang").agg(F.sum("n").alias("n")), "words"
    )

    # Size each bucket to hold the n-grams of roughly four blocks' worth of words.
    min_buckets = math.ceil(
        2 * (word_counts_df.agg(F.sum("n")).first()[0] or 0) / block_bytes
    )
    num_buckets = max(
        min_buckets, int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    hash_ngrams = partial(
        fingerprints.hash_ngrams, longest=longest, buckets=num_buckets, base=base
    )

    def filter_frequent(batches: Batches) -> Batches:
        return fingerprints.filter_frequent_entries(
            batches, least_count, step_bytes=4 * block_bytes
        )

    entries_df = blocks_df.mapInArrow(hash_ngrams, fingerprints.ENTRY_SCHEMA)
    frequent_df = entries_df.groupBy("words", "bucket").applyInArrow(
        filter_frequent, fingerprints.ENTRY_SCHEMA
    )
    pointers_df = materialize(
        frequent_df.drop("bucket", "fingerprints"), "pointers", "zstd"
    )
    cogrouped = blocks_df.groupBy("block").cogroup(pointers_df.groupBy("block"))
    phrases_df = cogrouped.applyInArrow(
        fingerprints.spell_out, "lang string, phrase string, count long"
    )
    counts_df = phrases_df.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return PhraseCounts(
        materialize(counts_df.filter(F.col("count") >= least_count), "phrases"),
        word_counts_df,
    )


def rank_collocations(
    counts: PhraseCounts,
    top_k: int = 2000,
    subsumption_threshold: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Return (lang, rank, phrase, a, l, r, n, score) for the `top_k` multi-word phrases per language.

    `a` is the phrase count and `n` is the language's total word count. A split into two parts with counts
    `l` and `r` scores floor(10^6 * a * a / (l * r)) in exact arithmetic. The lowest-scoring split is used,
    with ties going to the first. A phrase is dropped if a longer frequent phrase accounts for at least
    `subsumption_threshold` of its occurrences. Phrases are ranked by descending score, then descending
    `a`, then byte order. Empty input produces an empty result.
    """
    phrases_df = counts.phrases.withColumn("parts", F.split("phrase", " ")).filter(
        "size(parts) > 1"
    )
    scored_df = _find_weakest_splits(
        _drop_subsumed_phrases(phrases_df, subsumption_threshold), counts.phrases
    )
    ranked_df = _top_k_per_language(materialize(scored_df, "scored"), top_k)
    return ranked_df.join(counts.words, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _assign_blocks(batches: Batches, block_bytes: int) -> Batches:
    """Normalize texts and assign each to a block based on its cumulative starting byte offset."""
    first_block = TaskContext.get().partitionId() << 32
    total_bytes = 0
    for batch in split_batches(batches, "text"):
        texts, word_counts = fingerprints.normalise(batch["text"])
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        block, offset = np.divmod(total_bytes + sizes.cumsum() - sizes, block_bytes)
        total_bytes += sizes.sum()
        yield pa.record_batch(
            {
                "block": first_block + block,
                "offset": offset,
                "lang": batch["lang"],
                "n": word_counts,
                "text": texts,
            }
        )


def _subphrase(start: Column | int, num_words: Column) -> Column:
    return F.array_join(F.slice("parts", start, num_words), " ")


def _drop_subsumed_phrases(phrases_df: DataFrame, threshold: Fraction) -> DataFrame:
    phrase_len = F.size("parts")
    subphrase_len = F.col("words")
    subphrases_df = (
        phrases_df.filter(phrase_len > 2)
        .withColumn("words", F.explode(F.sequence(F.lit(2), phrase_len - 1)))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), phrase_len - subphrase_len + 1))
        )
        .groupBy("lang", _subphrase(F.col("start"), subphrase_len).alias("phrase"))
        .agg(F.max("count").alias("longer"))
    )
    is_subsumed = (
        _to_decimal("longer") * threshold.denominator
        >= _to_decimal("count") * threshold.numerator
    )
    return phrases_df.join(subphrases_df, ["lang", "phrase"], "left").filter(
        ~is_subsumed.eqNullSafe(True)
    )


def _find_weakest_splits(phrases_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Find each phrase's lowest-scoring split. Its parts are also frequent, so all are in `counts_df`."""
    phrase_len = F.size("parts")
    split_pos = F.col("cut")
    splits_df = phrases_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), phrase_len - 1))
    ).select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        "cut",
        _subphrase(1, split_pos).alias("head"),
        _subphrase(split_pos + 1, phrase_len - split_pos).alias("tail"),
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        splits_df = lookup_join(
            splits_df,
            counts_df.toDF("lang", part_col, count_col),
            ["lang", part_col],
            costly_facts=True,
        )
    score = F.call_function(
        "div",
        _to_decimal("a") * _to_decimal("a") * SCORE_SCALE,
        _to_decimal("l") * _to_decimal("r"),
    )
    weakest_split = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias(
        "weakest"
    )
    return (
        splits_df.groupBy("lang", "phrase", "a")
        .agg(weakest_split)
        .select("lang", "phrase", "a", "weakest.*")
    )


def _to_decimal(count_col: str) -> Column:
    """Cast a count to a decimal whose square times 10^6 still fits Spark's 38-digit precision limit."""
    return F.col(count_col).cast("decimal(16, 0)")


def _top_k_per_language(scored_df: DataFrame, top_k: int) -> DataFrame:
    """Select the top k in rounds over progressively fewer hash stripes, so no task sorts a whole language."""
    num_stripes = math.ceil(scored_df.count() / top_k)
    while True:
        num_stripes = max(1, math.ceil(num_stripes / _STRIPES_PER_MERGE))
        stripe_window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(num_stripes))
        )
        rank = F.row_number().over(
            stripe_window.orderBy(F.desc("score"), F.desc("a"), "phrase")
        )
        scored_df = scored_df.withColumn("rank", rank.cast("long")).filter(
            F.col("rank") <= top_k
        )
        if num_stripes == 1:
            return scored_df
