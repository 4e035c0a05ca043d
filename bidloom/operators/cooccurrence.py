"""Exact co-occurrence counts: the number of owners two items share, such as the users of two apps.

Enumerating item pairs is quadratic in the items per owner, and a placeholder user has nearly every
item, so the counts are computed as a tiled matrix product. Items are indexed within hash bands of
bounded width, a tile is a pair of bands, and each owner contributes one row with two short index
lists to a tile. A tile with many owners is split into shards, each of which emits its partial
counts as one packed block. Only fully aggregated cells that pass the filters are output as rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidloom.operators import tiles
from bidloom.operators.joins import lookup_join
from bidloom.storage.scratch import materialize

# Narrow bands increase parallelism, but each owner's list is replicated once per band, so a large
# vocabulary gets wider bands before it gets more of them. The widest tile takes 32 MB.
ITEMS_PER_BAND = 1024
PREFERRED_BANDS = 32
MAX_ITEMS_PER_BAND = 2048
ENTRIES_PER_SHARD = 1_000_000
# Beyond this limit, shards grow in size instead, since a single task sums all blocks of a tile.
MAX_SHARDS = 512

_TILE_KEYS = ["row_band", "column_band"]


def cooccurrence_counts(
    owner_items: DataFrame,
    min_shared: int,
    items_per_band: int = ITEMS_PER_BAND,
    entries_per_shard: int = ENTRIES_PER_SHARD,
    best_partners: int | None = None,
) -> DataFrame:
    """Return (item_a, item_b, owners_a, owners_b, shared) where item_a < item_b and shared >= `min_shared`.

    `owner_items` has distinct (owner, item) rows, with string items. It is scanned more than once, so
    it should be materialized. If `best_partners` is N, a pair may be pruned unless one item is among
    the other's top N partners, ranked by `shared` and then by name.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    item_counts = owner_items.groupBy("item").count()
    frequent_items = materialize(
        item_counts.filter(F.col("count") >= min_shared), "item-sizes"
    )
    num_items, num_entries, max_owners = frequent_items.agg(
        F.count("*"), F.sum("count"), F.max("count")
    ).first()
    num_bands = math.ceil(
        num_items
        / min(max(items_per_band, num_items / PREFERRED_BANDS), MAX_ITEMS_PER_BAND)
    )
    num_shards = (
        math.ceil(2 * (num_entries / num_bands + max_owners) / entries_per_shard)
        if num_items
        else 1
    )

    banded_items = frequent_items.withColumn(
        "band", F.pmod(F.hash("item"), F.lit(max(1, num_bands)))
    )
    item_index = F.row_number().over(Window.partitionBy("band").orderBy("item")) - 1
    items = materialize(banded_items.withColumn("number", item_index), "items")
    width = 1 + (items.agg(F.max("number")).first()[0] or 0)

    rows = _tile_rows(
        lookup_join(owner_items, items.drop("count"), "item", "inner", key_counts=items)
    )
    if num_shards > 1:
        sharded = rows.withColumn(
            "owner", F.pmod(F.xxhash64("owner"), F.lit(min(num_shards, MAX_SHARDS)))
        )
        rows = sharded.groupBy(*_TILE_KEYS, "owner").applyInArrow(
            tiles.make_shard_combiner(width), tiles.ROW_SCHEMA
        )
    cells = rows.groupBy(_TILE_KEYS).applyInArrow(
        tiles.make_tile_reducer(width, min_shared, best_partners),
        "row_band int, column_band int, row int, column int, shared long",
    )
    for axis in ("row", "column"):
        item_lookup = items.selectExpr(
            f"band AS {axis}_band", f"number AS {axis}", f"(item, count) AS {axis}_item"
        )
        cells = lookup_join(
            cells, item_lookup, [f"{axis}_band", axis], costly_facts=True
        )
    item_a = F.least("row_item", "column_item")
    item_b = F.greatest("row_item", "column_item")
    pairs = cells.select(
        item_a["item"], item_b["item"], item_a["count"], item_b["count"], "shared"
    )
    return pairs.toDF("item_a", "item_b", "owners_a", "owners_b", "shared")


def _tile_rows(owner_items: DataFrame) -> DataFrame:
    """Return one row per owner for each tile in the upper triangle where the owner has items."""
    band_indices = owner_items.groupBy("owner", "band").agg(
        F.sort_array(F.collect_list("number"))
    )
    return (
        band_indices.toDF("owner", "row_band", "rows")
        .join(band_indices.toDF("owner", "column_band", "columns"), "owner")
        .filter("row_band <= column_band")
    )
