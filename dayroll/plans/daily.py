"""The daily job and its multi-day forms.

One day: stage the day's feed rows, merge its two label feeds, publish the
merged rows (laid out by both labels) and both label summaries, replacing
whatever the day held before.  Many days: the same in one plan per table,
with the day as an extra join and grouping key.

Safety rules, in the order the jobs apply them:

1. validate the day(s) and check that every day has feed rows *before*
   touching storage; absent input must never clear a stored day;
2. write merged rows and summaries as new versions, which may be computed from
   the very rows that they are to replace;
3. publish them together: readers see all tables and days as they were before,
   or all as they are now.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayroll.functions.dates import day_range, validate_day
from dayroll.operators.merge import merge_feeds
from dayroll.operators.summaries import add_parts, label_pair_parts
from dayroll.plans.layout import (
    LABELS,
    Layout,
    read_merged,
    read_merged_table,
    read_staged,
    read_summary,
)
from dayroll.session import run_root
from dayroll.sources.sinks import append_partitioned, overwrite_days, write_day
from dayroll.sources.versions import publish, read_version, write_version
from dayroll.spec import DEFAULT_SPEC, MERGED_COLUMNS, MERGED_SCHEMA, BoxOfficeSpec


class MissingInputError(RuntimeError):
    """A day to be processed has no feed rows; nothing was written."""


def days_with_rows(feed: DataFrame, days: Sequence[int], day_col: str = "load_dt") -> set[int]:
    """Which of ``days`` have at least one row (one small aggregation; only day keys reach the driver)."""
    present = (
        feed.where(F.col(day_col).isin(list(days)))
        .select(day_col)
        .distinct()
        .collect()
    )
    return {int(r[0]) for r in present}


def require_input(feed: DataFrame, days: Sequence[int]) -> None:
    """Raise :class:`MissingInputError` unless every day has feed rows."""
    missing = sorted(set(days) - days_with_rows(feed, days))
    if missing:
        raise MissingInputError(f"no feed rows for day(s) {missing}; nothing was written")


def computed(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a staging table of their own and read them back."""
    path = run_root(spark, "reload")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


# ---------------------------------------------------------------- one day


def stage_day(
    spark: SparkSession,
    feed: DataFrame,
    layout: Layout,
    day: int | str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Replace the staged copy of one day with that day's feed rows; return the stored rows.

    Fails, leaving the stored copy as it was, when the day has no feed rows.
    With ``partition_by=LABELS`` the day is laid out by both labels, so that
    each of the merge's two feed filters reads its own feed's directories only; keep one layout per staged table.
    """
    day = validate_day(day)
    require_input(feed, [day])
    return _stage(spark, feed, layout, day, partition_by)


def _stage(spark: SparkSession, feed: DataFrame, layout: Layout, day: int, partition_by: Sequence[str]) -> DataFrame:
    write_day(feed.where(F.col("load_dt") == day).drop("load_dt"), layout.staged, day, partition_by=partition_by)
    return read_staged(spark, layout, partition_by).where(F.col("load_dt") == day)


def run_day(
    spark: SparkSession,
    feed: DataFrame,
    layout: Layout,
    day: int | str,
    spec: BoxOfficeSpec = DEFAULT_SPEC,
    stage_by: Sequence[str] = (),
) -> DataFrame:
    """Stage, merge and summarise one day, replacing its earlier outputs; return its merged rows.

    ``stage_by`` is passed to :func:`stage_day` as the staged layout.
    """
    day = validate_day(day)
    require_input(feed, [day])
    staged = _stage(spark, feed, layout, day, stage_by)
    publish_with_summaries(spark, merge_feeds(staged, spec), layout, [day], spec)
    return read_merged(spark, layout).where(F.col("load_dt") == day)


# ---------------------------------------------------------------- many days


def replace_days_of(
    spark: SparkSession, rows: DataFrame, table: str, days: Iterable[int], partition_by: Sequence[str] = (), by_day: bool = False
) -> None:
    """Make each named day of a table hold exactly ``rows`` of that day, all at once.

    ``rows`` carries ``load_dt`` and may be read from the table itself.
    ``by_day`` says that they are partitioned by day already.
    """
    days = sorted({int(d) for d in days})
    publish(spark, {table: write_version(rows.where(F.col("load_dt").isin(days)), table, partition_by, by_day=by_day)}, days)


def append_to_days(spark: SparkSession, rows: DataFrame, table: str, days: Iterable[int], partition_by: Sequence[str] = ()) -> None:
    """Add ``rows`` to the named days of a table, all at once; reruns duplicate them."""
    publish(spark, {table: write_version(rows, table, partition_by)}, days, replaces=False)


def publish_with_summaries(
    spark: SparkSession, merged: DataFrame, layout: Layout, days: Sequence[int], spec: BoxOfficeSpec = DEFAULT_SPEC
) -> None:
    """Replace ``days`` of the merged table and of both label summaries together."""
    version = write_version(merged, layout.merged, LABELS)
    stored = read_version(spark, layout.merged, [version], MERGED_SCHEMA, LABELS)
    publish(spark, {layout.merged: version, **summary_versions(spark, stored, layout, spec)}, days)


def summary_versions(
    spark: SparkSession, merged: DataFrame, layout: Layout, spec: BoxOfficeSpec = DEFAULT_SPEC
) -> dict[str, str]:
    """Write both label summaries of stored merged rows, to be published; return the version of each table."""
    pairs = computed(spark, label_pair_parts(merged, spec))
    return {
        layout.summary(dim): write_version(add_parts(pairs, ["load_dt", dim], spec.measures), layout.summary(dim)) for dim in LABELS
    }


def backfill(
    spark: SparkSession,
    feed: DataFrame,
    layout: Layout,
    start: int | str,
    end: int | str,
    spec: BoxOfficeSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Run the daily job for every day of ``start..end`` in one plan per table.

    Fails before writing if any day lacks input.  The day is an extra join
    and grouping key, so one merge and one aggregation cover all days.
    Returns the stored per-nation summaries of the range.
    """
    days = day_range(start, end)
    require_input(feed, days)
    in_range = feed.where(F.col("load_dt").between(days[0], days[-1]))
    # Every day has feed rows, so one dynamic overwrite replaces each staged day.
    overwrite_days(in_range, layout.staged)
    staged = read_staged(spark, layout).where(F.col("load_dt").between(days[0], days[-1]))
    publish_with_summaries(spark, merge_feeds(staged, spec), layout, days, spec)
    return read_summary(spark, layout, LABELS[1]).where(F.col("load_dt").between(days[0], days[-1]))


def replace_merged_days(
    spark: SparkSession,
    feed: DataFrame,
    target: str,
    days: Iterable[int | str],
    spec: BoxOfficeSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Reload the named days of a merged table from the feed; other days stay as they were.

    Fails without change when a named day has no feed rows.  Returns the
    whole stored table.
    """
    days = sorted({validate_day(d) for d in days})
    require_input(feed, days)
    merged = merge_feeds(feed.where(F.col("load_dt").isin(days)), spec)
    replace_days_of(spark, merged, target, days, partition_by=LABELS)
    return read_merged_table(spark, target)


def append_day(
    spark: SparkSession,
    feed: DataFrame,
    target: str,
    day: int | str,
    runs: int = 1,
    spec: BoxOfficeSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Append one day's merged rows under the table root ``runs`` times (append mode: reruns duplicate)."""
    day = validate_day(day)
    if runs < 1:
        raise ValueError("runs must be at least 1")
    merged = merge_feeds(feed.where(F.col("load_dt") == day), spec)
    for _ in range(runs):
        append_to_days(spark, merged, target, [day], LABELS)
    return read_merged_table(spark, target)


def publish_merged(df: DataFrame, target: str) -> None:
    """Write merged rows (with ``load_dt``) as a new table laid out by day and both labels."""
    append_partitioned(df.select(*MERGED_COLUMNS), target, ("load_dt", *LABELS))


# ---------------------------------------------------------------- published tables


def seed_published(spark: SparkSession, published: DataFrame, target: str) -> str:
    """Lay an existing published merged table out under ``target`` by day and both labels."""
    publish_merged(published.select(*MERGED_COLUMNS), target)
    return target


def catch_up(
    spark: SparkSession,
    feed: DataFrame,
    areas: DataFrame,
    target: str,
    status_path: str,
    start: int | str,
    end: int | str,
    spec: BoxOfficeSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Per area and day of ``start..end``: 'done', 'processed', 'missing' or 'blocked'.

    An area-day is done when the target table has a row for it; missing when
    the feed has none; blocked when an earlier day of the same area is
    missing; otherwise it is processed now: its merged rows are appended to
    the target, so a rerun reports it done.  The statuses are written to
    ``status_path`` before the target changes, and read back from there.
    """
    from pyspark.sql import Window

    days = day_range(start, end)
    lo, hi = days[0], days[-1]
    calendar = areas.select(
        "areaCd",
        F.explode(F.sequence(F.to_date(F.lit(str(lo)), "yyyyMMdd"), F.to_date(F.lit(str(hi)), "yyyyMMdd"))).alias("_d"),
    ).select("areaCd", F.date_format("_d", "yyyyMMdd").cast("int").alias("load_dt"))
    published = read_merged_table(spark, target).where(F.col("load_dt").between(lo, hi))
    done = published.select("areaCd", "load_dt").distinct().withColumn("_done", F.lit(True))
    fed = (
        feed.where(F.col("load_dt").between(lo, hi)).select("areaCd", "load_dt").distinct()
        .withColumn("_fed", F.lit(True))
    )
    flags = calendar.join(done, ["areaCd", "load_dt"], "left").join(fed, ["areaCd", "load_dt"], "left")
    is_done = F.coalesce(F.col("_done"), F.lit(False))
    is_missing = ~is_done & ~F.coalesce(F.col("_fed"), F.lit(False))
    earlier = Window.partitionBy("areaCd").orderBy("load_dt").rowsBetween(Window.unboundedPreceding, -1)
    blocked = F.coalesce(F.max(is_missing.cast("int")).over(earlier), F.lit(0)) == 1
    status = (
        F.when(is_done, "done").when(is_missing, "missing").when(blocked, "blocked").otherwise("processed")
    )
    flags.select("areaCd", "load_dt", status.alias("status")).write.mode("overwrite").parquet(status_path)
    statuses = spark.read.parquet(status_path)
    todo = statuses.where(F.col("status") == "processed").select("areaCd", "load_dt")
    rows = feed.where(F.col("load_dt").between(lo, hi)).join(todo, ["areaCd", "load_dt"], "left_semi")
    append_to_days(spark, merge_feeds(rows, spec), target, days, LABELS)
    return statuses


def upsert_by_key(spark: SparkSession, source: DataFrame, target: str) -> DataFrame:
    """Upsert merged rows into a merged table by (load_dt, areaCd, movieCd).

    Only days the source touches change: they then hold the source's rows and
    those target rows whose keys the source doesn't have.
    """
    from dayroll.operators.changes import upsert_rows

    src = computed(spark, source.where(F.col("movieCd").isNotNull()).select(*MERGED_COLUMNS))
    days = sorted(int(r[0]) for r in src.select("load_dt").distinct().collect())
    if days:
        current = read_merged_table(spark, target).where(F.col("load_dt").isin(days))
        replace_days_of(spark, upsert_rows(current, src), target, days, partition_by=LABELS)
    return read_merged_table(spark, target)
