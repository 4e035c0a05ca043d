"""Jobs that ingest raw logs into Parquet event tables. Each fails if its output already exists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.times import request_time
from bidloom.operators import cleaning, parsing
from bidloom.operators.geo import filter_located_user_events
from bidloom.operators.regions import address_regions, backfill_regions
from bidloom.schema import EVENT_SCHEMA_DDL, REGION_COLUMNS
from bidloom.sinks.files import is_valid_partition_value, require_absent, write_parquet
from bidloom.sources.events import (
    EXACT_REGION_COLUMNS,
    FALLBACK_PARTITION_VALUE,
    FALLBACK_PARTITION_DIR,
    read_csv_log,
    read_events,
    read_json_feed,
    read_log,
)
from bidloom.sources.lines import read_lines, with_line_ids
from bidloom.storage.filesystem import FileSystem

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def ingest_logs(
    spark: SparkSession, logs: str, output: str, codec: str = "snappy"
) -> DataFrame:
    """Convert raw comma-separated logs into a typed, compressed event table."""
    _check_paths(spark, logs, output)
    return write_parquet(read_log(spark, logs), output, codec)


def ingest_logs_by_region(
    spark: SparkSession, logs: str, output: str, codec: str = "snappy"
) -> DataFrame:
    """Convert raw logs into an event table partitioned by province and city.

    Region names that are not valid partition values don't fail the job. Those events are written to
    the `__UNFILED__` fallback partition in a second pass that runs only when needed. Any Parquet
    reader can read them there, and `read_events` restores their original region names.
    """
    _check_paths(spark, logs, output)
    events_df = read_log(spark, logs)
    is_valid_region = (
        is_valid_partition_value("provincename")
        & is_valid_partition_value("cityname")
        & (events_df.provincename != FALLBACK_PARTITION_VALUE)
    )
    fallback_metrics = Observation()
    write_parquet(
        events_df.observe(fallback_metrics, F.count_if(~is_valid_region)).filter(
            is_valid_region
        ),
        output,
        codec,
        REGION_COLUMNS,
    )
    # Spark prunes the observation along with the rest of the plan when there are no rows to write.
    if not read_events(spark, output).inputFiles() or any(
        fallback_metrics.get.values()
    ):
        fallback_df = events_df.filter(~is_valid_region).withColumnsRenamed(
            EXACT_REGION_COLUMNS
        )
        write_parquet(fallback_df, f"{output}/{FALLBACK_PARTITION_DIR}", codec)
    # Empty-string partition values are read back as null.
    return cleaning.fill_missing(read_events(spark, output))


def ingest_logs_csv(spark: SparkSession, logs: str, output: str) -> DataFrame:
    """Convert CSV logs into an event table, handling commas inside quoted fields."""
    _check_paths(spark, logs, output)
    return write_parquet(read_csv_log(spark, logs), output)


def ingest_logs_strict(
    spark: SparkSession, logs: str, output: str, fail_on_invalid: bool = False
) -> DataFrame:
    """Load only well-formed lines, rejecting invalid numbers instead of coercing them to zero.

    A single pass writes `<output>/outcome=accepted` and `<output>/outcome=quarantined`. Quarantined rows
    include the raw `line` and its `defect`. With `fail_on_invalid`, an invalid number fails the job.
    """
    _check_paths(spark, logs, output)
    lines_df = with_line_ids(read_lines(spark, logs))
    validated_df = parsing.validate_log(lines_df, keep=["log_file", "line_id", "line"])
    defect = F.col("defect")
    outcome = _outcome_column()
    if fail_on_invalid:
        error_message = F.concat_ws(
            " ", defect, F.lit("at line_id"), "line_id", F.lit("of"), "log_file"
        )
        is_invalid = defect.startswith(parsing.INVALID_NUMBER)
        outcome = F.when(is_invalid, F.raise_error(error_message)).otherwise(outcome)
    classified_df = validated_df.withColumns(
        {"outcome": outcome, "line": F.when(defect.isNotNull(), F.col("line"))}
    )
    classified_df.write.partitionBy("outcome").parquet(output)
    reader = spark.read.schema(f"log_file string, line_id long, {EVENT_SCHEMA_DDL}")
    return reader.parquet(_ensure_accepted_folder(spark, output))


def ingest_logs_via_json(
    spark: SparkSession, logs: str, documents: str, output: str
) -> DataFrame:
    """Stage well-formed lines as JSON with parsed request timestamps, then load them into an event table.

    JSON documents are written to `<documents>/outcome=accepted`. Malformed lines are written
    unchanged to `<documents>/outcome=quarantined`.
    """
    _check_paths(spark, logs, documents, output)
    validated_df = parsing.validate_log(
        read_lines(spark, logs), keep=["line"], null_is_blank=True
    )
    events_df = validated_df.withColumn("requestdate", request_time())
    output_line = F.when(F.col("defect").isNull(), parsing.event_to_json()).otherwise(
        F.col("line")
    )
    events_df.select(output_line.alias("line"), _outcome_column()).write.partitionBy(
        "outcome"
    ).text(documents)

    accepted_df = read_lines(spark, _ensure_accepted_folder(spark, documents))
    parsed_df = parsing.events_from_json(
        accepted_df, events_df.drop("line", "defect").schema
    )
    output_df = write_parquet(parsed_df, output)
    if spark.read.parquet(output).dtypes != output_df.dtypes:
        raise RuntimeError(
            f"the table at {output} doesn't read back with the event schema"
        )
    return output_df


def ingest_json_events(
    spark: SparkSession, feed: str, output: str, infer_schema: bool = False
) -> DataFrame:
    """Load the JSON Lines feed into an event table."""
    _check_paths(spark, feed, output)
    return write_parquet(read_json_feed(spark, feed, infer_schema), output)


def normalize_blank_text(spark: SparkSession, events: str, output: str) -> DataFrame:
    """Copy an event table, normalizing nulls, blank strings and the literal "null" to one missing value."""
    return write_parquet(cleaning.normalize_blanks(read_events(spark, events)), output)


def located_user_events(spark: SparkSession, events: str, output: str) -> DataFrame:
    """Write the events that have a device identifier and coordinates within the service area."""
    located_df = filter_located_user_events(read_events(spark, events))
    return write_parquet(cleaning.fill_missing(located_df), output)


def region_backfill_from_ip(
    spark: SparkSession, events: str, dictionary: str, output: str
) -> DataFrame:
    """Copy an event table, backfilling unknown regions by IP address and adding a `status` column.

    The IP-to-region lookup table is derived from the same events and written to `dictionary`.
    """
    _check_paths(spark, events, dictionary, output)
    events_df = read_events(spark, events)
    ip_regions_df = write_parquet(address_regions(events_df), dictionary)
    return write_parquet(backfill_regions(events_df, ip_regions_df), output)


def log_field_quality(spark: SparkSession, logs: str, quarantine: str) -> DataFrame:
    """Quarantine lines with too few fields and count, per field, the values ingestion would coerce to 0."""
    _check_paths(spark, logs, quarantine)
    lines_df = with_line_ids(read_lines(spark, logs))
    write_parquet(parsing.short_lines(lines_df), quarantine)
    return cleaning.field_quality(lines_df)


def _outcome_column() -> Column:
    return (
        F.when(F.col("defect").isNull(), ACCEPTED)
        .otherwise(QUARANTINED)
        .alias("outcome")
    )


def _ensure_accepted_folder(spark: SparkSession, output: str) -> str:
    """Create both outcome directories, since Spark skips empty partitions, and return the accepted path."""
    for outcome in (ACCEPTED, QUARANTINED):
        FileSystem(spark, output).make_folder(f"{output}/outcome={outcome}")
    return f"{output}/outcome={ACCEPTED}"


def _check_paths(spark: SparkSession, source: str, *outputs: str) -> None:
    paths = [source, *outputs]
    if not all(path.strip() for path in paths):
        raise ValueError("input and output paths must not be empty")
    if len({path.rstrip("/") for path in paths}) < len(paths):
        raise ValueError("input and output paths must differ")
    require_absent(spark, *outputs)
