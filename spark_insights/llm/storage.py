"""Tables that multi-step jobs write between their steps."""

from __future__ import annotations

import gc
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from spark_insights.session import scratch_path


_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later steps then start from the written rows: a lost executor costs one re-read, not
    a recomputation, and the optimiser knows the table's real size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialise`` wrote, once nothing reads them any more.

    Shuffle files of finished steps go too: Spark removes them when their plans are
    collected, which on a driver with little to do may otherwise take very long.
    """
    for table in tables:
        jvm, path = table.sparkSession._jvm, _written.pop(table)
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
    gc.collect()
    SparkSession.active()._jvm.System.gc()
