"""Predefined corpus queries: functions of (spark, data_dir) with production parameters.

`data_dir` contains `documents.parquet` and, for some queries, `labels.parquet` or `benchmark.parquet`.
Each query covers every document, with digests in place of long texts and token lists. Tokenizer
files are read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.llm import quality_rules
from bidloom.llm.collocations import count_phrases, rank_collocations
from bidloom.llm.columns import is_held_out
from bidloom.llm.decontamination import find_contamination
from bidloom.llm.lattice import Vocabulary
from bidloom.llm.likelihood import score_likelihood
from bidloom.llm.near_duplicates import near_duplicate_classes
from bidloom.llm.near_links import Likeness
from bidloom.llm.packing import batch_count, split_into_pieces, pack_pieces
from bidloom.llm.pii import KINDS, find_personal_data
from bidloom.llm.prefix_trie import build_trie, with_end_digests
from bidloom.llm.quality import evaluate_quality, order_rules
from bidloom.llm.repeats import remove_repeats
from bidloom.llm.sharding import assign_shards
from bidloom.llm.token_files import (
    read_token_files,
    with_global_offsets,
    write_token_files,
)
from bidloom.llm.toxicity import ToxicityModel, train_toxicity_model, score_toxicity
from bidloom.operators.execution import repartition_for_parallelism
from bidloom.storage.scratch import scratch_path

LATTICE_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOKEN_FILE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_FILE_END_ID = 2
LIKELIHOOD_FOLDS = 10
TOXICITY_FOLDS = 5
SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def subword_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood under models trained on 90% of the corpus."""
    vocabulary = Vocabulary.from_sentencepiece(
        _resolve_tokenizer_path(LATTICE_VOCABULARY, tokenizer_dir)
    )
    return score_likelihood(
        _read_documents(spark, data_dir), vocabulary, is_held_out(LIKELIHOOD_FOLDS)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark item, if any, each document contains."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII spans, plus all spans as text."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all repeated 200-byte substrings."""
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def metadata_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of near-equal byte size, by language, source and length."""
    documents = read_table(spark, data_dir, "documents")
    return assign_shards(documents, ["lang", "source", "n_chars"], SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    return near_duplicate_classes(
        _read_documents(spark, data_dir), Likeness(3, Fraction(85, 100))
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, holding out 20% of them."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(TOXICITY_FOLDS))
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    return score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def pack_documents(
    docs: DataFrame, with_ids: bool, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences, including their token ids if `with_ids` is set."""
    pieces = split_into_pieces(
        docs,
        _resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    meta_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    token_cols = ["ids"] if with_ids else []
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        *meta_cols, *token_cols
    )
    return pack_pieces(checksummed, batch_count(docs.count())).select(
        *meta_cols, "sequence_id", "offset", *token_cols
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document piece."""
    return pack_documents(_read_documents(spark, data_dir), False, tokenizer_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and whether it passes all rules."""
    documents = _read_documents(spark, data_dir)
    metrics = (
        quality_rules.n_words,
        quality_rules.word_chars,
        quality_rules.n_symbols,
        quality_rules.n_dup_lines,
        quality_rules.n_repeat_words,
    )
    return evaluate_quality(
        documents, order_rules(documents, measures=metrics), metrics
    ).select(
        "doc_id",
        *[metric.__name__ for metric in metrics],
        F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words").alias(
            "base_failed"
        ),
        "kept",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 strongest bigram and trigram collocations per language."""
    return rank_collocations(count_phrases(_read_documents(spark, data_dir)))


def describe_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the nodes of the conversations' prefix trie, keyed by minimum conv_id and depth."""
    count_cols = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = with_end_digests(build_trie(turns, conversations))
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *count_cols, "ends_sha256"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip documents through scratch token files and return their offsets, token counts and checksums."""
    output_dir = scratch_path(spark, "tokens")
    tokenizer_path = _resolve_tokenizer_path(TOKEN_FILE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path,
        TOKEN_FILE_END_ID,
    )
    checksums = (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return with_global_offsets(checksums, output_dir).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, data_dir, "documents"))


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
