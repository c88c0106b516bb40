"""Reading the input tables and day-partitioned outputs.

Inputs are read with declared schemas, never inferred, so that a scan of an
empty or partial directory has a stable type and so the planner can prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayroll.functions.dates import validate_day
from dayroll.spec import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table (``<base_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def scan_day(spark: SparkSession, root: str, day: int | str, schema: T.StructType | None = None) -> DataFrame:
    """Read one day's directory ``<root>/load_dt=<day>``; the day column is not recovered.

    A missing day is an error (Spark reports the missing path).
    """
    day = validate_day(day)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/load_dt={day}")


EMPTY = "\x01"


def directory_value(label: Column) -> Column:
    """What a label's directory is named after.  A plain name cannot tell an empty text from NULL, so a mark goes before it."""
    return F.when((label == "") | label.startswith(EMPTY), F.concat(F.lit(EMPTY), label)).otherwise(label)


def restored_labels(rows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """The labels that directories are named after.  A filter on them reads the directories that it needs only."""
    marked = {name: F.col(name).startswith(EMPTY) for name in labels}
    return rows.withColumns({n: F.when(m, F.substr(n, F.lit(2))).otherwise(F.col(n)) for n, m in marked.items()}) if labels else rows


def scan_partitioned(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    columns: list[str] | None = None,
    missing_ok: bool = False,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Read a partitioned table, recovering partition columns from directory names.

    ``schema`` must include the partition columns, so that an all-NULL or
    empty-string partition comes back as a typed NULL.  Columns are returned
    in ``columns`` order (default: schema order), not Spark's
    partition-columns-last order.  ``labels`` are the text columns that may
    name directories; see :func:`directory_value`.  With ``missing_ok`` a table that was never
    written (no folder) reads as zero rows of ``schema``.
    """
    order = columns or [f.name for f in schema.fields]
    try:
        df = (
            spark.read.schema(schema)
            .option("basePath", path)
            .option("recursiveFileLookup", "false")
            .parquet(path)
        )
    except AnalysisException as exc:
        if missing_ok and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema).select(*order)
        raise
    return restored_labels(df, labels).select(*order)


def register_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Name DataFrames as temporary views so that SQL can query them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
