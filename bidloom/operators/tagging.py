"""Event tagging: one (keys, tag, weight) row per event and tag, with weight 1.

`keys` lists the columns that identify the event in the output and defaults to the session ID.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions import tags
from bidloom.functions.kpis import KPI_INPUT_COLUMNS, KPIS, kpi
from bidloom.operators.apps import with_app_name
from bidloom.operators.execution import repartition_for_parallelism
from bidloom.operators.geo import geohash_within_bbox, with_business_areas, with_geohash
from bidloom.operators.joins import fits_broadcast, lookup_join
from bidloom.operators.reports import with_rates
from bidloom.operators.tally import BucketCounter
from bidloom.schema import filled
from bidloom.storage.scratch import materialize

SESSION = ("sessionid",)


@dataclass(frozen=True)
class TagDictionaries:
    """Lookup tables for the built-in taggers. Business-area tags are skipped if `areas` is None."""

    apps: DataFrame
    stop_words: DataFrame
    areas: DataFrame | None = None


def tag_rows(
    events: DataFrame, *taggers: Column, keys: Sequence[str] = SESSION
) -> DataFrame:
    """Apply the taggers to each event and return one row per non-null tag."""
    exploded = events.select(
        *map(filled, keys), F.explode(_concat_tags(taggers)).alias("tag")
    )
    return exploded.filter("tag IS NOT NULL").withColumn(
        "weight", F.lit(1).cast("long")
    )


def app_tags(
    events: DataFrame, apps: DataFrame, keys: Sequence[str] = SESSION
) -> DataFrame:
    """Tag each event with its app name, if available from the log or the app dictionary."""
    return tag_rows(
        with_app_name(events, apps), tags.app_tagger(F.col("app")), keys=keys
    )


def keyword_tags(
    events: DataFrame, stop_words: DataFrame, keys: Sequence[str] = SESSION
) -> DataFrame:
    """Tag each event with its keywords, excluding stop words and keywords of invalid length."""
    keyword_rows = tag_rows(
        events.filter("keywords != ''"), tags.keyword_tagger(), keys=keys
    )
    return _drop_invalid_keywords(keyword_rows, stop_words, exempt=F.lit(False))


def business_area_tags(
    events: DataFrame, areas: DataFrame, keys: Sequence[str] = SESSION
) -> DataFrame:
    """Tag each event with the business areas of its geohash cell."""
    matched_events = lookup_join(geohash_within_bbox(events), areas, "geohash", "inner")
    return tag_rows(
        matched_events, tags.business_area_tagger(F.col("business")), keys=keys
    )


def event_tags(
    events: DataFrame,
    dictionaries: TagDictionaries,
    extra_taggers: Sequence[Column] = (),
    keys: Sequence[str] = SESSION,
) -> DataFrame:
    """Return each event's distinct tags from the built-in taggers and `extra_taggers`.

    Tags are deduplicated across taggers, and extra tags are exempt from stop word filtering. If the
    area dictionary is large, its join shuffles only the keys and geohash cells of geolocated events.
    """
    entries = _explode_tag_entries(events, dictionaries, extra_taggers, keys, marks=())
    tag_entries = entries.filter("NOT is_cell").drop("is_cell")
    if not _has_large_areas(dictionaries):
        return tag_entries
    cell = _cell_entry(_concat_tags(extra_taggers) if extra_taggers else None)
    cell_entries = tag_rows(geohash_within_bbox(events), F.array(cell), keys=keys)
    return tag_entries.unionByName(
        _expand_area_tags(materialize(cell_entries, "visits"), dictionaries.areas)
    )


def aggregate_tags(
    events: DataFrame,
    dictionaries: TagDictionaries,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    input_cols: Sequence[str] = (),
    extra_taggers: Sequence[Column] = (),
    marks: Sequence[Column] = (),
    stored: bool = False,
    tally: BucketCounter | None = None,
) -> DataFrame:
    """Compute additive `aggregates` over `event_tags` by key and tag, in one scan of the events.

    The aggregates may reference `weight` and `input_cols`. Each non-null value in `marks` adds a
    zero-weight tag. A large area dictionary is never joined to raw events: geohash cells are aggregated
    like tags, then expanded to their areas. If `stored` is set, the result is materialized in scratch
    tables, so callers can reuse it without making their own copy. `tally` counts those tables' rows.
    """
    if tally and not stored:
        raise ValueError("only stored sums can be tallied")
    observe_counts = tally.counting if tally else lambda df: df
    entries = _explode_tag_entries(
        events, dictionaries, extra_taggers, [*keys, *input_cols], marks
    )
    if not _has_large_areas(dictionaries):
        tag_sums = entries.groupBy(*keys, "tag").agg(*aggregates)
        return materialize(observe_counts(tag_sums), "tag-sums") if stored else tag_sums
    is_area = F.col("is_cell") | F.col("tag").startswith(tags.AREA_PREFIX)
    tag_sums = (
        entries.groupBy(*keys, "tag", "is_cell")
        .agg(*aggregates)
        .withColumn("is_area", is_area)
    )
    tag_sums = materialize(observe_counts(tag_sums), "tag-sums", split_by="is_area")
    cell_sums, extra_area_sums, non_area_sums = (
        tag_sums.filter(condition).drop("is_cell", "is_area")
        for condition in (
            "is_area AND is_cell",
            "is_area AND NOT is_cell",
            "NOT is_area",
        )
    )
    partial_sums = _expand_area_tags(cell_sums, dictionaries.areas).unionByName(
        extra_area_sums
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in non_area_sums.columns[len(keys) + 1 :]
    ]
    area_sums = partial_sums.groupBy(*keys, "tag").agg(*sum_exprs)
    return non_area_sums.unionByName(
        materialize(observe_counts(area_sums), "area-sums") if stored else area_sums
    )


def tag_kpis(events: DataFrame, dictionaries: TagDictionaries) -> DataFrame:
    """Compute delivery KPIs and rates per tag."""
    return with_rates(
        aggregate_tags(
            repartition_for_parallelism(events),
            dictionaries,
            [],
            list(map(kpi, KPIS)),
            KPI_INPUT_COLUMNS,
        )
    )


def _has_large_areas(dictionaries: TagDictionaries) -> bool:
    return dictionaries.areas is not None and not fits_broadcast(dictionaries.areas)


def _explode_tag_entries(
    events: DataFrame,
    dictionaries: TagDictionaries,
    extra_taggers: Sequence[Column],
    keys: Sequence[str],
    marks: Sequence[Column],
) -> DataFrame:
    """Explode each event's cell, marks, extra tags and built-in tags into (keys, tag, weight, is_cell) rows.

    The geohash cell is emitted in place of area tags only if the area dictionary is too large to broadcast.
    """
    enriched = with_app_name(events, dictionaries.apps)
    taggers = [
        tags.ad_slot_tagger(),
        tags.device_tagger(),
        tags.app_tagger(F.col("app")),
        tags.keyword_tagger(),
    ]
    extra_tags, cell = None, F.lit(None)
    if extra_taggers:
        enriched = enriched.withColumn(
            "added_tags", F.array_distinct(_concat_tags(extra_taggers))
        )
        extra_tags = F.col("added_tags")
    if _has_large_areas(dictionaries):
        enriched = with_geohash(enriched)
        cell = _cell_entry(extra_tags)
    elif dictionaries.areas is not None:
        enriched = with_business_areas(enriched, dictionaries.areas)
        taggers.append(tags.business_area_tagger(F.col("business")))
    last_exempt_pos = F.lit(len(marks))
    if extra_tags is not None:
        # The built-in taggers have distinct prefixes, so only extra taggers can introduce duplicates.
        taggers = [extra_tags, F.array_except(_concat_tags(taggers), extra_tags)]
        last_exempt_pos = last_exempt_pos + F.size(extra_tags)
    exploded_tags = F.posexplode(
        F.concat(F.array(cell, *marks), _concat_tags(taggers))
    ).alias("position", "tag")
    entries = enriched.select(
        *map(filled, keys), last_exempt_pos.alias("last_given"), exploded_tags
    )
    is_exempt = F.expr("position <= last_given")
    valid_entries = _drop_invalid_keywords(
        entries.filter("tag IS NOT NULL"), dictionaries.stop_words, is_exempt
    )
    return valid_entries.selectExpr(
        *keys,
        "tag",
        f"bigint(position > {len(marks)} OR position = 0) AS weight",
        "position = 0 AS is_cell",
    )


def _cell_entry(extra_tags: Column | None) -> Column:
    """Encode the event's geohash and any area tags in `extra_tags` as a comma-separated string."""
    if extra_tags is None:
        return F.col("geohash")
    extra_area_tags = F.filter(
        extra_tags, lambda tag: tag.startswith(tags.AREA_PREFIX) & ~tag.contains(",")
    )
    return F.concat("geohash", F.lit(","), F.array_join(extra_area_tags, ","))


def _expand_area_tags(cell_entries: DataFrame, areas: DataFrame) -> DataFrame:
    """Expand rows whose `tag` is a `_cell_entry` into one row per area not already listed in the entry."""
    matched_cells = lookup_join(
        cell_entries.withColumn("geohash", F.substring_index("tag", ",", 1)),
        areas,
        "geohash",
        "inner",
    )
    new_area_tags = F.array_except(
        tags.business_area_tagger(F.col("business")), F.split("tag", ",")
    )
    return matched_cells.withColumn("tag", F.explode(new_area_tags)).select(
        cell_entries.columns
    )


def _concat_tags(taggers: Sequence[Column]) -> Column:
    empty_tags = F.array().cast("array<string>")
    return F.concat(*[F.coalesce(tagger, empty_tags) for tagger in taggers])


def _drop_invalid_keywords(
    df: DataFrame, stop_words: DataFrame, exempt: Column
) -> DataFrame:
    stop_tags = stop_words.select(
        F.concat(F.lit(tags.KEYWORD_PREFIX), "word").alias("checked")
    )
    length_filtered = df.filter(exempt | tags.has_valid_keyword_length(F.col("tag")))
    with_join_key = length_filtered.withColumn("checked", F.when(~exempt, F.col("tag")))
    return lookup_join(with_join_key, stop_tags, "checked", "left_anti").select(
        df.columns
    )
