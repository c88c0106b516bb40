"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dayroll.session import run_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the session's shared folder and read it back.

    Use it where a result is needed more than once or where recomputing it
    after a lost executor would be dear.  The rows no longer depend on the
    plan that made them.
    """
    spark = df.sparkSession
    path = run_root(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``mapInArrow`` for rows that hold whole texts.

    Sets the session's Arrow batches to 500 rows: the usual 10,000 texts at a
    time would take more memory than all else that a task holds.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return df.mapInArrow(function, schema)
