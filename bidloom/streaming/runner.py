"""Helpers for starting streaming queries with exactly-once batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bidloom.storage.scratch import scratch_scope
from bidloom.storage.store import Store


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under `output_dir`."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .start()
    )


def start_store_query(
    writer: DataStreamWriter,
    store_dir: str,
    trigger_interval: str | None,
    update_store: Callable[[Store, DataFrame, int], None],
) -> StreamingQuery:
    """Start a query that calls `update_store(store, batch_df, batch_id)` for each micro-batch.

    The callback must pass the batch ID to its commit. Spark replays a batch if the query stopped
    before checkpointing it; a batch whose ID is already committed to the store is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, store_dir)
        if batch_id < store.last_batch:
            raise RuntimeError(
                f"the checkpoint in {store_dir} is older than the store beside it"
            )
        if batch_id == store.last_batch:
            # Spark's own streaming state advances only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch_df.sparkSession):
            update_store(store, batch_df, batch_id)

    return start(writer.foreachBatch(process_batch), store_dir, trigger_interval)


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Use `count` state partitions for queries started within this context.

    Every partition is checkpointed after every batch, so a query with little state should not
    inherit the thousands of partitions that a cluster uses for large shuffles.
    """
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, count)
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)
