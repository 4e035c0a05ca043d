"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

An item's *containment* in a document is the fraction of its distinct word shingles found in that
document. A short item in a long document has a tiny Jaccard similarity, so no single signature length
works for all sizes. Following Zhu et al., "LSH Ensemble" (2016), both sides are partitioned by size,
and the signature length for each pair of partitions is derived from their bounds.

Signatures are bottom-k MinHash: a set's k smallest hashes. Shorter signatures are prefixes of longer
ones, so a document is hashed once for all item partitions. Document-item pairs with overlapping
signatures are verified against the actual shingles. Only built-in Spark functions are used.

Items shorter than one shingle get a separate partition per word count. Documents are also shingled
at each of those widths.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.llm.columns import content_key, keyed_rows, row_key, sanitized_text
from bidloom.operators.joins import lookup_join, anti_join, semi_join
from bidloom.storage.scratch import materialize

SHINGLE_WORDS = 5
CONTAINMENT = Fraction(4, 5)
MISS_RATE = 1e-6
# Each row is a few numeric columns, so a broadcast takes at most about 100 MB of memory.
BROADCAST_ROWS = 2_000_000

_WORD = r"[\p{L}\p{N}\p{M}]+"
_PARTITION_RATIO = 1.25
# Shingles in more items than this are treated as question template text, which is not discriminative.
_TEMPLATE_ITEM_THRESHOLD = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    containment: Fraction = CONTAINMENT,
    miss_rate: float = MISS_RATE,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return (doc_id, contaminated, n_items, item_id, containment) for each row of `docs`.

    `benchmark` has columns (item_id, text). `n_items` counts the benchmark rows that meet the
    `containment` threshold. `item_id` is the best match, with ties broken by smallest id, or null with
    containment 0 if nothing matches. There are no false positives, and each match is missed with
    probability at most `miss_rate`. An index larger than `broadcast_rows` falls back to a shuffle
    join, with the same result.

    Words are lowercased runs of letters and digits. An item shorter than one shingle matches any
    document that contains its words consecutively. Null texts and texts without words match nothing,
    and long texts are never truncated. Every input row gets a result, including duplicates and rows
    with a null id. Other columns are ignored. An empty benchmark flags no documents, and empty `docs`
    produces an empty result.
    """
    matches = _matches(
        docs, benchmark, shingle_words, containment, miss_rate, broadcast_rows
    )
    match_order = F.struct(-F.col("containment"), F.col("item_id").isNull(), "item_id")
    match_summary = matches.groupBy("key").agg(
        F.sum("copies").alias("n_items"),
        F.min_by("item_id", match_order).alias("item_id"),
        F.max("containment").alias("containment"),
    )
    return (
        docs.select("doc_id", row_key().alias("key"))
        .join(match_summary, "key", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "item_id",
            F.zeroifnull("containment").alias("containment"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    containment: Fraction = CONTAINMENT,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    matches = _matches(
        docs, benchmark, shingle_words, containment, MISS_RATE, BROADCAST_ROWS
    )
    contaminated_keys = materialize(matches.select("key").distinct(), "leaks")
    return anti_join(keyed_rows(docs), contaminated_keys, "key").select("row.*")


def _matches(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    containment: Fraction,
    miss_rate: float,
    broadcast_rows: int,
) -> DataFrame:
    """Return (key, item_id, copies, containment) for each document and each distinct item it contains."""
    items = _prepare_benchmark_items(benchmark, width, containment)
    shingles = items.select(
        "item", "width", "size", "needed", F.inline(F.arrays_zip("shingle", "hash"))
    )
    shingles = materialize(shingles.distinct(), "shingles")
    use_broadcast = shingles.count() <= broadcast_rows
    texts = docs.select(row_key().alias("key"), sanitized_text().alias("text"))
    index = _build_signature_index(shingles, miss_rate)
    fraction_by_width = dict(index.groupBy("width").max("share").collect()) or {
        width: 0.0
    }
    candidates = _find_candidate_pairs(texts, index, fraction_by_width, use_broadcast)

    candidate_docs = materialize(
        semi_join(texts, candidates.select("key"), "key"), "suspects"
    )
    doc_shingles = candidate_docs.select(
        "key", F.explode(F.flatten(_shingles(list(fraction_by_width)))).alias("shingle")
    )
    if use_broadcast:
        item_hashes = shingles.select(F.xxhash64("shingle").alias("known"))
        doc_shingles = doc_shingles.join(
            F.broadcast(item_hashes),
            F.xxhash64("shingle") == F.col("known"),
            "left_semi",
        )
    overlap_counts = (
        lookup_join(
            candidates,
            items.select("item", F.array_distinct("shingle").alias("all")),
            "item",
            "inner",
        )
        .select("key", "item", F.explode("all").alias("shingle"))
        .join(doc_shingles, ["key", "shingle"], "left_semi")
        .groupBy("key", "item")
        .agg(F.count("*").alias("shared"))
    )
    return (
        lookup_join(
            overlap_counts,
            items.drop("shingle", "hash"),
            "item",
            "inner",
            costly_facts=True,
        )
        .filter("shared >= needed")
        .selectExpr("key", "item_id", "copies", "shared / size AS containment")
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, width: int, containment: Fraction
) -> DataFrame:
    """Deduplicate benchmark texts and compute their shingles, hashes and the overlap required to match."""
    texts = benchmark.groupBy(sanitized_text().alias("text")).agg(
        F.min("item_id").alias("item_id"), F.count("*").alias("copies")
    )
    numerator, denominator = containment.as_integer_ratio()
    items = (
        texts.withColumn("item", content_key(F.col("text")))
        .withColumn("width", F.least(F.size(_words()), F.lit(width)))
        .withColumns(
            {"shingle": _shingles([width])[0], "hash": _shingle_hashes([width])[0]}
        )
        .withColumn("size", F.size(F.array_distinct("shingle")).cast("long"))
        .withColumn(
            "needed",
            F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}"),
        )
    )
    return materialize(items.drop("text"), "items")


def _build_signature_index(shingles: DataFrame, miss_rate: float) -> DataFrame:
    """Build the index of item signatures, with columns (hash, item, width, share).

    `share` is the fraction of a document's hashes to compare against. A match is missing at most
    `size - needed` shingles, so its smallest shared hash is among the item's smallest
    `size - needed + 1`. With `overlap` shared shingles, that hash falls outside the lowest `share` of
    the document's hashes with probability at most (1 - share) ** overlap.

    A template shingle would make every item that contains it a candidate, so template shingles are
    excluded, up to half of the required overlap.
    """
    item_counts = materialize(
        shingles.groupBy("hash").agg(F.count("*").alias("holders")), "holders"
    )
    item_window = Window.partitionBy("item")
    frequency_rank = F.row_number().over(
        item_window.orderBy(F.desc("holders"), "shingle")
    )
    is_template = (F.col("holders") > _TEMPLATE_ITEM_THRESHOLD) & (
        frequency_rank <= F.col("needed") / 2
    )
    min_overlap = _partition_bound(F.col("overlap"), F.floor)
    index = (
        lookup_join(shingles, item_counts, "hash", "inner")
        .withColumn("template", is_template)
        .withColumn(
            "overlap", F.col("needed") - F.count_if("template").over(item_window)
        )
        .filter("NOT template")
        .withColumn("rank", F.row_number().over(item_window.orderBy("hash")))
        .filter("rank <= size - needed + 1")
        .select(
            "hash",
            "item",
            "width",
            (1 - F.pow(F.lit(miss_rate), 1 / min_overlap)).alias("share"),
        )
    )
    return materialize(index, "index")


def _find_candidate_pairs(
    texts: DataFrame,
    index: DataFrame,
    fraction_by_width: dict[int, float],
    use_broadcast: bool,
) -> DataFrame:
    """Return (key, item) for the document-item pairs whose signatures share a hash.

    `fraction_by_width` maps each shingle width to the longest signature any item requires, as a
    fraction of the document's hashes.
    """
    per_width = texts.select(
        "key",
        F.posexplode_outer(_shingle_hashes(list(fraction_by_width))).alias(
            "number", "hashes"
        ),
    )
    hash_sets = per_width.withColumn("hashes", F.sort_array(F.array_distinct("hashes")))
    with_bounds = hash_sets.withColumn(
        "bound", _partition_bound(F.greatest(F.size("hashes"), F.lit(1)), F.ceil)
    )
    max_fraction = F.lit(list(fraction_by_width.values()))[F.col("number")]
    signature = F.slice("hashes", 1, F.ceil(F.col("bound") * max_fraction).cast("int"))
    probes = with_bounds.select(
        "key", "bound", F.posexplode(signature).alias("rank", "hash")
    )
    hits = probes.join(F.broadcast(index) if use_broadcast else index, "hash")
    return materialize(
        hits.filter("rank < bound * share").select("key", "item").distinct(),
        "candidates",
    )


def _partition_bound(size: Column, round_fn: Callable[[Column], Column]) -> Column:
    """Return the lower (`floor`) or upper (`ceil`) bound of the geometric partition containing `size`."""
    return F.pow(F.lit(_PARTITION_RATIO), round_fn(F.log(_PARTITION_RATIO, size)))


def _shingles(widths: Sequence[int]) -> Column:
    return _map_sliding_windows(
        _words(), widths, lambda *words: F.concat_ws(" ", *words)
    )


def _shingle_hashes(widths: Sequence[int]) -> Column:
    return _map_sliding_windows(
        F.transform(_words(), lambda word: F.xxhash64(word)), widths, F.xxhash64
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)


def _map_sliding_windows(
    values: Column, widths: Sequence[int], combine: Callable[..., Column]
) -> Column:
    """Apply `combine` to each sliding window of `values`, returning one array per width.

    A non-empty input shorter than the width produces a single partial window.
    """

    def map_windows(array: Column, width: int) -> Column:
        size = F.size(array)
        starts = F.slice(
            F.sequence(F.lit(0), F.greatest(size - width, F.lit(0))), 1, size
        )
        return F.transform(
            starts,
            lambda start: combine(*[F.get(array, start + n) for n in range(width)]),
        )

    # Bind the array to a lambda argument so it is evaluated once. Spark would inline a column at every use.
    return F.transform(
        F.array(values), lambda array: F.array(*[map_windows(array, n) for n in widths])
    )[0]
