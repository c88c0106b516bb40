"""Publishing repaired rows: merged by repaired codes, or filed under corrected labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayroll.operators.repair import merge_repaired, relabelled, uncoded_rows
from dayroll.plans.daily import computed, publish_with_summaries
from dayroll.plans.layout import LABELS, Layout, read_merged
from dayroll.sources.versions import publish, scan_versions, write_version
from dayroll.spec import FEED_SCHEMA


def set_aside_path(layout: Layout) -> str:
    return f"{layout.root.rstrip('/')}/set_aside"


def read_set_aside(spark: SparkSession, layout: Layout) -> DataFrame:
    """Feed rows that no code could be found for, as they were received."""
    return scan_versions(spark, set_aside_path(layout), FEED_SCHEMA)


def publish_repaired(spark: SparkSession, feed: DataFrame, layout: Layout) -> DataFrame:
    """Replace the merged rows of every day of ``feed`` by its repaired merge; return all stored merged rows.

    Rows without a code or a telling title are stored unchanged beside them
    (:func:`read_set_aside`).  Both tables change together.
    """
    days = [int(r[0]) for r in feed.select("load_dt").distinct().collect()]
    if days:
        uncoded = computed(spark, uncoded_rows(feed.select(*FEED_SCHEMA.names)))
        aside = uncoded.where("code IS NULL").drop("code")
        merged = merge_repaired(feed.select(*FEED_SCHEMA.names), uncoded)
        tables = {
            layout.merged: write_version(merged, layout.merged, LABELS),
            set_aside_path(layout): None if aside.isEmpty() else write_version(aside, set_aside_path(layout)),
        }
        publish(spark, tables, days)
    return read_merged(spark, layout)


def relabel_published(spark: SparkSession, movie_info: DataFrame, layout: Layout) -> DataFrame:
    """File stored merged rows under the master's labels; return all stored merged rows.

    Days with a changed label are written anew with both their summaries, and
    switched at once.  All other days are left alone, so a second run changes nothing.
    """
    rows = relabelled(read_merged(spark, layout), movie_info)
    days = [int(r[0]) for r in rows.where("changed").select("load_dt").distinct().collect()]
    if days:
        publish_with_summaries(spark, rows.where(F.col("load_dt").isin(days)).drop("changed"), layout, days)
    return read_merged(spark, layout)
