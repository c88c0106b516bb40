"""Writing day-partitioned Parquet tables.

A table lives under ``<root>``, one ``load_dt=<day>`` directory per day and,
optionally, one sub-directory level per label.  The day is kept in the path
only, and so are labels: other readers find and filter them there.  Replacing a day overwrites its directory with Spark's static overwrite,
so label sub-directories that the new data no longer has disappear too;
days that are not named are never touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayroll.functions.dates import validate_day
from dayroll.sources.tables import directory_value


def day_path(root: str, day: int) -> str:
    return f"{root.rstrip('/')}/load_dt={validate_day(day)}"


def laid_out(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` with the text columns of ``partition_by`` as their directories are to be named."""
    texts = [c for c in partition_by if isinstance(df.schema[c].dataType, T.StringType)]
    return df.withColumns({c: directory_value(F.col(c)) for c in texts}) if texts else df


def write_day(df: DataFrame, root: str, day: int | str, partition_by: Sequence[str] = ()) -> None:
    """Replace one day of a table with ``df`` (which must not hold the day column).

    ``partition_by`` lays the day out in label sub-directories.  The
    ``rebalance`` hint spreads rows over tasks by those labels without
    capping the parallelism at the handful of label pairs.
    """
    (
        laid_out(df, partition_by).hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(day_path(root, int(day)))
    )


def append_partitioned(df: DataFrame, root: str, partition_by: Sequence[str] = ("load_dt",)) -> None:
    """Append rows under the table root, laid out by ``partition_by``; reruns duplicate rows."""
    (
        laid_out(df, partition_by).hint("rebalance", *partition_by)
        .write.mode("append")
        .partitionBy(*partition_by)
        .parquet(root.rstrip("/"))
    )


def overwrite_days(df: DataFrame, root: str, partition_by: Sequence[str] = ("load_dt",)) -> None:
    """Replace, in one job, every partition of ``partition_by`` that ``df`` has rows for.

    Dynamic partition overwrite: partitions without new rows are left alone,
    so use it only where every partition to replace has rows and nothing
    lies below the partition level.
    """
    (
        laid_out(df, partition_by).hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(root.rstrip("/"))
    )
