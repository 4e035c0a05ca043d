"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables. Every stage except the last preserves all input columns, including
extra ones. Empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.llm.decontamination import drop_contaminated
from bidloom.llm.near_duplicates import drop_near_duplicates
from bidloom.llm.pii import redact_personal_data
from bidloom.llm.queries import pack_documents, read_table, toxicity_model
from bidloom.llm.toxicity import drop_toxic
from bidloom.operators.execution import repartition_for_parallelism
from bidloom.session import build_session
from bidloom.sinks.files import require_absent
from bidloom.storage.scratch import materialize_with_cleanup, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from `labels`. Null and empty texts are kept.

    The filter depends only on the text, so duplicate rows are all kept or all dropped.
    """
    return drop_toxic(repartition_for_parallelism(docs), toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each cluster of documents linked by 80% five-word shingle similarity.

    Identical rows are deduplicated too. Texts without words never count as duplicates and are kept.
    """
    return drop_near_duplicates(repartition_for_parallelism(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's shingles.

    Null and empty texts are kept. The filter depends only on the text, so duplicate rows are all
    kept or all dropped.
    """
    return drop_contaminated(
        repartition_for_parallelism(docs), read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`, if present, for non-null texts.

    Null texts stay null. Duplicate rows are all redacted and kept.
    """
    redacted_df = redact_personal_data(repartition_for_parallelism(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its token `ids` and position.

    Null texts are treated as empty. Duplicate rows are packed as separate documents.
    """
    return pack_documents(repartition_for_parallelism(docs), with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as <name>.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    require_absent(spark, args.output)
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
