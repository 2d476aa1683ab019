"""Shared pieces of the streaming jobs: file sources, idempotent batch sinks, runners."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spark_insights.sources.tables import SCHEMAS


def table_source(root: str, name: str) -> str:
    """A file-source path for one raw table below ``root``.

    A streaming file source needs a folder or a glob; the one-element glob
    ``{<name>.parquet}`` matches the table whether it is a single file or a folder of
    part files, and new files land beside it.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_file_stream(spark: SparkSession, source: str, table: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``source`` (at any depth) as a stream with ``table``'s declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def attempt_path(folder: str, batch_id: int) -> str:
    """A new folder for one attempt at writing batch ``batch_id`` below ``folder``.

    Attempt names sort by creation time. A batch replayed after a crash (between its write
    and the checkpoint commit) gets a new attempt with the same rows; readers keep only
    the latest complete attempt, so nothing is counted twice and nothing is deleted.
    """
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{folder.rstrip('/')}/batch_id={batch_id}/attempt={stamp}"


def batch_writer(table: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that writes each batch as a new attempt folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.write.parquet(attempt_path(table, batch_id))
    return write


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything it found, then stop it."""
    try:
        query.awaitTermination(timeout_s)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def latest_per_key(table: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """The row of each key from its highest ``batch_id`` (the key's current value)."""
    latest = F.max_by(F.struct(*cols), "batch_id").alias("v")
    return table.groupBy(*keys).agg(latest).select(*keys, *[F.col("v")[c].alias(c) for c in cols])


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """The written batches, each from its latest complete attempt (unfinished attempts
    hold only hidden temporary files and contribute no rows).

    The list of latest attempts, one short row per batch, is broadcast: an exchange by
    batch would put all rows of a batch in one task.
    """
    written = spark.read.option("basePath", table).parquet(table) \
        .withColumn("attempt", F.col("attempt").cast("string"))
    latest = written.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return written.join(F.broadcast(latest), ["batch_id", "attempt"], "left_semi").drop("attempt")
