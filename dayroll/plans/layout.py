"""Where the published tables live under one root, and how they are read back."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayroll.operators.latest import FACTS_SCHEMA
from dayroll.sources.tables import scan_partitioned
from dayroll.sources.versions import scan_versions
from dayroll.spec import FEED_SCHEMA, MERGED_COLUMNS, MERGED_SCHEMA, MEASURES

LABELS: tuple[str, str] = ("multiMovieYn", "repNationCd")


def summary_schema(dimension: str) -> T.StructType:
    return T.StructType(
        [T.StructField("load_dt", T.IntegerType()), T.StructField(dimension, T.StringType())]
        + [T.StructField(f"sum_{m}", T.DoubleType()) for m in MEASURES]
    )


def without(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != name])


@dataclass(frozen=True)
class Layout:
    """The tables of the daily job under one root.

    * ``staged``: feed rows as received, ``load_dt=<day>/``;
    * ``merged``: merged rows, ``load_dt=<day>/multiMovieYn=<v>/repNationCd=<v>/``;
    * ``sum_multi`` and ``sum_nation``: label summaries, ``load_dt=<day>/``;
    * ``latest_lists`` and ``facts``: each list's latest delivery, and typed
      values per movie, area and day, ``load_dt=<day>/``.

    Days and the labels of merged rows live in directory names only.  The merged
    rows and their summaries change together (:mod:`dayroll.sources.versions`).
    """

    root: str

    @property
    def staged(self) -> str:
        return f"{self.root.rstrip('/')}/staged"

    @property
    def merged(self) -> str:
        return f"{self.root.rstrip('/')}/merged"

    @property
    def sum_multi(self) -> str:
        return f"{self.root.rstrip('/')}/sum_multi"

    @property
    def sum_nation(self) -> str:
        return f"{self.root.rstrip('/')}/sum_nation"

    @property
    def latest_lists(self) -> str:
        return f"{self.root.rstrip('/')}/latest_lists"

    @property
    def facts(self) -> str:
        return f"{self.root.rstrip('/')}/facts"

    def summary(self, dimension: str) -> str:
        return self.sum_multi if dimension == LABELS[0] else self.sum_nation


def read_staged(spark: SparkSession, layout: Layout, partition_by: Sequence[str] = ()) -> DataFrame:
    """The staged rows; ``partition_by`` names the labels that days were staged by, if any."""
    return scan_partitioned(spark, layout.staged, FEED_SCHEMA, missing_ok=True, labels=partition_by)


def read_merged_table(spark: SparkSession, path: str) -> DataFrame:
    """A merged table laid out by day and both labels, columns in published order (empty if never written)."""
    return scan_versions(spark, path, MERGED_SCHEMA, list(MERGED_COLUMNS), LABELS)


def read_merged(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_merged_table(spark, layout.merged)


def read_summary(spark: SparkSession, layout: Layout, dimension: str) -> DataFrame:
    return scan_versions(spark, layout.summary(dimension), summary_schema(dimension))


def read_latest_lists(spark: SparkSession, layout: Layout) -> DataFrame:
    return scan_partitioned(spark, layout.latest_lists, FEED_SCHEMA, missing_ok=True)


def read_facts(spark: SparkSession, layout: Layout) -> DataFrame:
    return scan_partitioned(spark, layout.facts, FACTS_SCHEMA, missing_ok=True)


def with_day(df: DataFrame, day: int, columns: list[str]) -> DataFrame:
    """Put the day back as a constant integer column, in ``columns`` order."""
    return df.withColumn("load_dt", F.lit(int(day)).cast("int")).select(*columns)
