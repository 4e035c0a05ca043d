"""Near-duplicate detection using HyperMinHash LSH bands, verified against the full shingle sets.

All texts are sketched in a single pass, and exact duplicates collapse into one node. Only the texts of
nodes that share a band are re-read for `near_links` to verify. A duplicate class is a connected component.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.llm import hyperminhash
from bidloom.llm.batches import Batches, split_batches
from bidloom.llm.columns import content_key, keyed_rows, row_key, sanitized_text
from bidloom.llm.near_links import (
    Likeness,
    find_candidate_groups,
    find_group_components,
    with_component,
)
from bidloom.operators.joins import lookup_join, anti_join, semi_join
from bidloom.storage.scratch import materialize, materialize_with_cleanup

TEXTS_PER_BLOCK = 128

_SKETCH_BYTES = 2**20


def near_duplicate_classes(
    docs: DataFrame,
    config: Likeness = Likeness(),
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row of `docs`.

    `component_id` is the smallest id in the connected component, and `kept` flags the rows with that id.
    Every edge is verified exactly. The false negative rate is about 1e-5 for pairs right at the
    threshold, and far lower for more similar pairs. `texts_per_block` limits task size and does not
    affect the result.

    A null text or a text without words has no shingles and matches nothing. Texts are never truncated.
    Duplicate rows each get the same result, and different texts are not linked just because they share
    an id. Non-null ids take precedence over null ids; a class with only null ids has a null
    `component_id` and is kept. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_duplicate_classes(docs, config, texts_per_block).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(docs: DataFrame, config: Likeness = Likeness()) -> DataFrame:
    """Keep exactly one row per class of `near_duplicate_classes`, preserving all columns.

    The row with the smallest id is kept. Ties, such as duplicate rows, are broken by row content.
    """

    def find_duplicate_keys() -> DataFrame:
        """Return the keys to drop entirely, and the keys to deduplicate to one row (flagged by `stays`)."""
        classes = _assign_duplicate_classes(docs, config, TEXTS_PER_BLOCK)
        keys = materialize(classes.groupBy("key", "component", "kept").count(), "keys")
        singleton_key = F.when(F.col("component").isNull(), F.col("key"))
        canonical_keys = (
            keys.filter("kept")
            .groupBy("component", singleton_key)
            .agg(F.min("key").alias("key"))
        )
        flagged_keys = keys.join(
            canonical_keys.selectExpr("key", "true AS stays"), "key", "left"
        )
        return flagged_keys.filter("stays IS NULL OR count > 1").select("key", "stays")

    duplicate_keys = materialize_with_cleanup(
        docs.sparkSession, find_duplicate_keys, "contested"
    )
    rows = keyed_rows(docs)
    keys_to_deduplicate = duplicate_keys.filter("stays").select("key")
    deduplicated = anti_join(rows, duplicate_keys, "key")
    if not keys_to_deduplicate.isEmpty():
        canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string")))
        deduplicated = deduplicated.union(
            semi_join(rows, keys_to_deduplicate, "key")
            .groupBy("key")
            .agg(canonical_row)
        )
    return deduplicated.select("row.*")


def _assign_duplicate_classes(
    docs: DataFrame, config: Likeness, texts_per_block: int
) -> DataFrame:
    rows = docs.select(row_key().alias("key"), "doc_id", sanitized_text().alias("text"))
    sketches = _build_sketches(rows, config)
    by_text = sketches.filter("n_shingles > 0").groupBy("text_key")
    min_aggs = [F.min(name).alias(name) for name in ("node", "doc_id", "n_shingles")]
    nodes = materialize(
        by_text.agg(*min_aggs, F.first("bands").alias("bands")), "nodes"
    )

    members = find_candidate_groups(nodes)
    candidates = semi_join(
        sketches.select("key", "node", "registers", "bands"),
        members.select("node"),
        "node",
    )
    candidates = materialize(candidates, "chosen")
    texts = semi_join(
        rows.select("key", "text"), candidates.select("key"), "key"
    ).dropDuplicates(["key"])
    texts = materialize(texts.join(candidates, "key").drop("key"), "texts")
    components = find_group_components(members, texts, config, texts_per_block)

    labels = with_component(nodes.select("text_key", "node", "doc_id"), components)
    labels = materialize(labels, "labels")
    min_doc_ids = materialize(
        labels.groupBy("component").agg(F.min("doc_id").alias("first_id")), "firsts"
    )
    classes = lookup_join(
        labels.select("text_key", "component"), min_doc_ids, "component"
    )
    row_metadata = sketches.select("key", "doc_id", "n_shingles", "text_key")
    return (
        lookup_join(row_metadata, materialize(classes, "classes"), "text_key")
        .withColumn("component_id", F.coalesce("first_id", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _build_sketches(rows: DataFrame, config: Likeness) -> DataFrame:
    """Return (key, doc_id, text_key, n_shingles, registers, bands, node), where `node` is a unique row id."""
    band_width = hyperminhash.choose_band_width(float(config.similarity))

    def sketch_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _SKETCH_BYTES):
            shingle_sets = hyperminhash.hashed_shingles(
                batch["text"], config.shingle_words
            )
            registers = hyperminhash.registers(shingle_sets)
            yield (
                batch.drop_columns("text")
                .append_column(
                    "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                )
                .append_column(
                    "registers", pa.array([row.tobytes() for row in registers])
                )
                .append_column(
                    "bands",
                    pa.array(list(hyperminhash.band_keys(registers, band_width))),
                )
            )

    keyed = rows.withColumn("text_key", content_key(F.col("text")))
    schema = (
        keyed.drop("text").schema.toDDL()
        + ", n_shingles long, registers binary, bands array<long>"
    )
    sketches = keyed.mapInArrow(sketch_batches, schema).withColumn(
        "node", F.monotonically_increasing_id()
    )
    return materialize(sketches, "sketches")
