"""Tables that outlast a run: each run finds, replaces and extends what earlier runs left under a root."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayroll.functions.dates import validate_day
from dayroll.operators.latest import by_area_day, latest_list_snapshot, movie_day_facts
from dayroll.operators.summaries import sum_measures
from dayroll.plans.daily import append_to_days, computed, replace_days_of, require_input, run_day, summary_versions
from dayroll.plans.layout import (
    LABELS,
    Layout,
    read_facts,
    read_latest_lists,
    read_merged,
    read_merged_table,
    read_staged,
    read_summary,
)
from dayroll.sources.sinks import overwrite_days, write_day
from dayroll.sources.versions import publication_numbers, publish, take_back
from dayroll.spec import MERGED_SCHEMA


def publish_latest_lists(spark: SparkSession, feed: DataFrame, layout: Layout) -> DataFrame:
    """Replace the whole table of latest deliveries by that of ``feed``."""
    (
        latest_list_snapshot(by_area_day(feed)).write.mode("overwrite")
        .option("partitionOverwriteMode", "static").partitionBy("load_dt").parquet(layout.latest_lists)
    )
    return read_latest_lists(spark, layout)


def publish_facts(spark: SparkSession, feed: DataFrame, layout: Layout) -> DataFrame:
    """Replace the typed facts of the days that ``feed`` has facts for; other days stay."""
    overwrite_days(movie_day_facts(feed), layout.facts)
    return read_facts(spark, layout)


def publish_days(spark: SparkSession, feed: DataFrame, layout: Layout, days: Iterable[int | str]) -> DataFrame:
    """Run the daily job, latest deliveries and facts included, once for each of ``days`` in turn.

    A day that is no calendar day or has no feed rows fails its run before
    any table changes.  Returns :func:`stored_totals`.
    """
    for day in days:
        day = validate_day(day)
        require_input(feed, [day])
        rows = feed.where(F.col("load_dt") == day)
        latest, facts = computed(spark, latest_list_snapshot(rows)), computed(spark, movie_day_facts(rows))
        run_day(spark, feed, layout, day)
        write_day(latest.drop("load_dt"), layout.latest_lists, day)
        write_day(facts.drop("load_dt"), layout.facts, day)
    return stored_totals(spark, layout)


def stored_totals(spark: SparkSession, layout: Layout) -> DataFrame:
    """Per table and stored day: its rows and its sales."""
    tables = {
        "staged": read_staged(spark, layout),
        "merged": read_merged(spark, layout),
        "latest_lists": read_latest_lists(spark, layout),
        "facts": read_facts(spark, layout),
        **{name: read_summary(spark, layout, dim).withColumnRenamed("sum_salesAmt", "salesAmt")
           for name, dim in zip(("sum_multi", "sum_nation"), LABELS)},
    }
    totals = None
    for name, rows in tables.items():
        sums = sum_measures(rows.withColumn("n", F.lit(1)), ["load_dt"], ["n", "salesAmt"]).select(
            F.lit(name).alias("table_name"), "load_dt", F.col("sum_n").cast("bigint").alias("n_rows"),
            F.col("sum_salesAmt").alias("sales"),
        )
        totals = sums if totals is None else totals.unionByName(sums)
    return totals


def publish_complete_areas(
    spark: SparkSession, fresh: DataFrame, lacking: DataFrame, target: str, held_path: str
) -> DataFrame:
    """Replace the area-days of a merged table that ``fresh`` has rows for and no list is ``lacking`` of.

    All other area-days stay as they were.  ``lacking`` has a row for each
    missing list; those that hold fresh rows back are written to ``held_path``.
    Fresh rows, published rows and lacking lists meet by area-day, where the
    kinds present decide which rows stay; they are then written as they lie.
    """
    area_day = ["load_dt", "areaCd"]
    arrived = fresh.select(*area_day).distinct()
    lacking.join(arrived, area_day, "left_semi").write.mode("overwrite").parquet(held_path)
    ready = arrived.join(lacking, area_day, "left_anti")
    days = [int(r[0]) for r in ready.select("load_dt").distinct().collect()]
    if days:
        kinds = (lacking.select(*area_day), fresh, read_merged_table(spark, target))
        lists, new, old = (rows.where(F.col("load_dt").isin(days)).withColumn("_kind", F.lit(n)) for n, rows in enumerate(kinds))
        rows = by_area_day(new.unionByName(old).unionByName(lists, allowMissingColumns=True))
        so_far = Window.partitionBy(*area_day).orderBy("_kind")
        # Fresh rows, and no lacking list before them; rows without an area belong to no area-day.
        is_ready = F.col("areaCd").isNotNull() & (F.min("_kind").over(so_far) == 1)
        rows = rows.withColumn("_chosen", F.when(is_ready, 1).otherwise(2)).where(F.col("_kind") == F.col("_chosen"))
        replace_days_of(spark, rows.select(*MERGED_SCHEMA.names), target, days, partition_by=LABELS, by_day=True)
    return read_merged_table(spark, target)


def summarize_stored(spark: SparkSession, merged: DataFrame, layout: Layout) -> DataFrame:
    """Replace both label summaries of every day that stored merged rows have; return all stored summaries."""
    days = [int(r[0]) for r in merged.select("load_dt").distinct().collect()]
    if days:
        publish(spark, summary_versions(spark, merged, layout), days)
    return read_both_summaries(spark, layout)


def undo_last_publication(spark: SparkSession, layout: Layout, days: Iterable[int | str]) -> DataFrame:
    """Give ``days`` the merged rows and summaries back that they had before the last publication; return all merged rows."""
    last = publication_numbers(spark, layout.merged)[-1]
    take_back(spark, layout.merged, last, [validate_day(d) for d in days])
    return read_merged(spark, layout)


def write_label_directories(spark: SparkSession, merged: DataFrame, root: str) -> DataFrame:
    """Lay merged rows out for other readers; return each directory with its rows and sales.

    Directories are named load_dt=…/multiMovieYn=…/repNationCd=… in the usual
    way, which cannot tell an empty label from NULL.  A new run replaces the
    whole table, so directories of labels that are gone disappear.
    """
    by = ("load_dt", *LABELS)
    merged.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(root)
    stored = spark.read.schema(merged.schema).parquet(root)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    placed = stored.select("salesAmt", F.lit(1).alias("n"), F.regexp_extract(path, r"(load_dt=[^/]*/[^/]*/[^/]*)/[^/]*$", 1).alias("directory"))
    return sum_measures(placed, ["directory"], ["n", "salesAmt"]).select(
        "directory", F.col("sum_n").cast("bigint").alias("n_rows"), F.col("sum_salesAmt").alias("sales")
    )


def append_summaries(spark: SparkSession, summaries: dict[str, DataFrame], layout: Layout, day: int, runs: int = 1) -> None:
    """Append one day's rows of each label summary to its table ``runs`` times; reruns duplicate rows."""
    for dim, summary in summaries.items():
        rows = summary.where(F.col("load_dt") == validate_day(day))
        for _ in range(runs):
            append_to_days(spark, rows, layout.summary(dim), [day])


def read_both_summaries(spark: SparkSession, layout: Layout, dims: Sequence[str] = LABELS) -> DataFrame:
    """The stored rows of both label summaries as (load_dt, dimension, label, sums...)."""
    both = [
        read_summary(spark, layout, dim).withColumnRenamed(dim, "label").withColumn("dimension", F.lit(dim)) for dim in dims
    ]
    sums = [c for c in both[0].columns if c.startswith("sum_")]
    return both[0].unionByName(both[1]).select("load_dt", "dimension", "label", *sums)
