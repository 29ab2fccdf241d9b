"""Helpers for reading file streams and running streaming queries."""

import logging
from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gleanmill.functions.times import format_duration, epoch_micros
from gleanmill.session import temporary_settings
from gleanmill.sources.files import Schema

logger = logging.getLogger(__name__)

EVENT_TIME = "event_time"

# Scale factor applied to ``event_time`` in ``exact_time`` mode.
_EXACT_TIME_SCALE = 2
_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024
# A query retains progress only for recent batches, so poll it while the query runs.
_REPORTED_BATCHES = 500
_SECONDS_BETWEEN_REPORTS = 10

# Applied to the queries started here unless the session overrides them.
STREAM_DEFAULTS = {
    # Keeps state off the heap and uploads only its changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merges a hot key's events into partial sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def read_file_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in a directory, reading each once in modification time order.

    Unless ``files_per_batch`` is given, a batch takes about one file split per core. Either way,
    a large backlog is processed incrementally, so state is evicted between batches.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE).parquet(
        path
    )


def _deduplicate_locally(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Spark does map-side deduplication for ``dropDuplicates`` in batch queries but not on streams,
    so every copy of a heavily duplicated row would otherwise be shuffled to one task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def scale_to_exact_time(duration: timedelta) -> timedelta:
    """Scale ``duration`` to match ``event_time`` in ``exact_time`` mode."""
    return duration * _EXACT_TIME_SCALE


def with_event_time(
    stream: DataFrame, time: str, delay: timedelta, exact_time: bool = False
) -> DataFrame:
    """Add an ``event_time`` column derived from ``time``, with a watermark of ``delay``.

    A row exactly ``delay`` late must be kept, but Spark drops rows equal to the watermark, which
    has millisecond precision. So ``event_time`` is shifted off millisecond boundaries by at most a
    microsecond, which does not affect fixed windows. With ``exact_time``, the watermark delay is
    extended by a millisecond instead, and ``event_time`` is scaled by two. The extra delay and
    rounding together then add less than one real millisecond of latency.
    """
    micros = epoch_micros(time)
    if exact_time:
        micros = micros * _EXACT_TIME_SCALE
        delay = scale_to_exact_time(delay) + timedelta(milliseconds=1)
    else:
        micros = micros.bitwiseOR(1)
    timestamped = stream.withColumn(EVENT_TIME, F.timestamp_micros(micros))
    return timestamped.withWatermark(EVENT_TIME, format_duration(delay))


def drop_replays(
    stream: DataFrame,
    keys: Sequence[str],
    time: str,
    delay: timedelta,
    exact_time: bool = False,
) -> DataFrame:
    """Deduplicate on ``keys`` and ``time``, evicting state once ``time`` advances by ``delay``.

    The result has a watermarked ``event_time`` column, suitable for fixed windows by default. To
    compare event times across rows, as sessions and joins do, set ``exact_time`` and scale
    durations with ``scale_to_exact_time``.
    """
    watermarked = with_event_time(
        _deduplicate_locally(stream, [*keys, time]), time, delay, exact_time
    )
    return watermarked.dropDuplicates([*keys, EVENT_TIME])


def ingest_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    keys: Sequence[str],
    time: str,
    delay: timedelta,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a file stream and drop rows that duplicate a key within ``delay``.

    If duplicates always have the original row's ``time``, ``drop_replays`` needs half the state.
    """
    stream = _deduplicate_locally(
        read_file_stream(spark, path, schema, files_per_batch), list(keys)
    )
    watermarked = with_event_time(stream, time, delay)
    return watermarked.dropDuplicatesWithinWatermark(list(keys)).drop(EVENT_TIME)


def create_checkpointed_writer(
    stream: DataFrame, output_dir: str, name: str
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``output_dir``."""
    return stream.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoints/{name}"
    )


def _count_dropped_rows_per_batch(query: StreamingQuery) -> dict[int, int]:
    counts = (
        (
            progress.batchId,
            sum(op.numRowsDroppedByWatermark for op in progress.stateOperators),
        )
        for progress in query.recentProgress
    )
    return {batch_id: count for batch_id, count in counts if count}


def process_available(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a query over all available data, and warn if the watermark dropped any rows."""
    settings = {
        name: spark.conf.get(name, value) for name, value in STREAM_DEFAULTS.items()
    }
    settings["spark.sql.streaming.numRecentProgressUpdates"] = str(_REPORTED_BATCHES)
    with temporary_settings(spark, settings):
        query = writer.trigger(availableNow=True).start()
        dropped_counts, is_done = {}, False
        try:
            while not is_done:
                is_done = query.awaitTermination(_SECONDS_BETWEEN_REPORTS)
                dropped_counts |= _count_dropped_rows_per_batch(query)
        finally:
            query.stop()
    if dropped_counts:
        logger.warning(
            "%d rows came too far out of order and were dropped",
            sum(dropped_counts.values()),
        )


def append_to_table(
    stream: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append all available data to the table ``name`` exactly once, and return the table."""
    spark = stream.sparkSession
    path = f"{output_dir}/{name}"
    writer = create_checkpointed_writer(stream, output_dir, name).partitionBy(
        list(partition_by)
    )
    process_available(spark, writer.format("parquet").option("path", path))
    return spark.read.schema(stream.schema).parquet(path)
