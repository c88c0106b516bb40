"""The daily job's building blocks, each run on its own over the feed.

These jobs exercise one step at a time — reading a day, reading a
partitioned table, writing a day by labels, writing a summary, appending,
SQL over named views, splitting the feeds, the join and the coalesce,
stamping the day, summing a set of measures, the NULL fallback and the day
key — so each step's behaviour can be inspected and tested in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayroll.functions.dates import day_key as to_day_key
from dayroll.functions.parsing import nvl as nvl_col
from dayroll.jobs.common import feed, fresh_layout
from dayroll.jobs.sql import MERGED_ROWS_SQL, SUM_LIST_SQL, parsed
from dayroll.operators import merge as merge_ops
from dayroll.operators.summaries import sum_measures as sum_measures_op
from dayroll.operators.summaries import summarize_by
from dayroll.plans.layout import LABELS, read_merged, read_summary, without
from dayroll.sources.sinks import append_partitioned as append_op
from dayroll.sources.sinks import write_day
from dayroll.sources.tables import register_views, scan_day as scan_day_op, scan_partitioned as scan_partitioned_op
from dayroll.spec import FEED_SCHEMA, MERGED_COLUMNS, MERGED_SCHEMA

DAY = 20240318
SUBSET = ("salesAmt", "audiCnt", "scrnCnt", "showCnt")
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def _day_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feed(spark, sf_dir).where(F.col("load_dt") == DAY)


def scan_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One day written to its day directory and read back by path (the day stays in the path)."""
    root = fresh_layout(spark, "scan_day").staged
    write_day(_day_rows(spark, sf_dir).drop("load_dt"), root, DAY)
    return scan_day_op(spark, root, DAY, without(FEED_SCHEMA, "load_dt"))


def scan_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merged rows of one day laid out by labels, read back with labels recovered; rows per label pair."""
    layout = fresh_layout(spark, "scan_partitioned")
    merged = merge_ops.merge_feeds(_day_rows(spark, sf_dir))
    write_day(merged.drop("load_dt"), layout.merged, DAY, partition_by=LABELS)
    stored = scan_partitioned_op(spark, layout.merged, MERGED_SCHEMA, list(MERGED_COLUMNS), labels=LABELS)
    return stored.groupBy("load_dt", *LABELS).agg(F.count(F.lit(1)).alias("n_rows"))


def write_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merged rows of one day written under its day directory by both labels, read back."""
    layout = fresh_layout(spark, "write_partitioned")
    merged = merge_ops.merge_feeds(_day_rows(spark, sf_dir))
    write_day(merged.drop("load_dt"), layout.merged, DAY, partition_by=LABELS)
    return read_merged(spark, layout)


def write_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One day's film-category summary written under its day directory, read back."""
    layout = fresh_layout(spark, "write_summary")
    merged = merge_ops.merge_feeds(_day_rows(spark, sf_dir))
    write_day(summarize_by(merged, LABELS[0]).drop("load_dt"), layout.sum_multi, DAY)
    return read_summary(spark, layout, LABELS[0])


def append_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One day's merged rows appended twice at the table root: every row twice."""
    layout = fresh_layout(spark, "append_partitioned")
    merged = merge_ops.merge_feeds(_day_rows(spark, sf_dir))
    for _ in range(2):
        append_op(merged, layout.merged, ("load_dt", *LABELS))
    return read_merged(spark, layout)


DAILY_FEED_COUNTS_SQL = (
    "SELECT load_dt, COUNT(*) AS n_rows, COUNT(DISTINCT areaCd) AS n_areas, "
    "COUNT(DISTINCT request_id) AS n_requests FROM boxoffice_feed GROUP BY load_dt"
)


def sql_over_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-day row, area and request counts, written as SQL over the feed registered as a view."""
    register_views(spark, boxoffice_feed=feed(spark, sf_dir))
    return spark.sql(DAILY_FEED_COUNTS_SQL)


def filter_multi_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The left feed: rows without a nation label."""
    return merge_ops.left_feed(feed(spark, sf_dir))


def filter_nation_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The right feed: rows without a film-category label."""
    return merge_ops.right_feed(feed(spark, sf_dir))


def _joined(spark: SparkSession, sf_dir: str) -> DataFrame:
    f = feed(spark, sf_dir)
    return merge_ops.full_outer_join(merge_ops.left_feed(f), merge_ops.right_feed(f), ("load_dt", "areaCd", "movieCd"))


def full_outer_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Day, area, code and rank from both sides of the full outer join of the two feeds."""
    cols = ("load_dt", "areaCd", "movieCd", "rank")
    return _joined(spark, sf_dir).select(*[f"l_{c}" for c in cols], *[f"r_{c}" for c in cols])


def coalesce_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Several columns taken left-else-right over the join."""
    return merge_ops.coalesce_columns(_joined(spark, sf_dir), ["load_dt", "areaCd", "movieCd", "rank", "salesAmt", "audiCnt"])


def nvl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The keys and one measure taken left-else-right over the join."""
    j = _joined(spark, sf_dir)
    return j.select(
        *[nvl_col(F.col(f"l_{c}"), F.col(f"r_{c}")).alias(c) for c in ("load_dt", "areaCd", "movieCd")],
        nvl_col(F.col("l_salesAmt"), F.col("r_salesAmt")).alias("salesAmt"),
    )


def stamp_load_dt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One day's rows with the day column dropped and stamped again as the first column."""
    return merge_ops.stamp_day(_day_rows(spark, sf_dir).drop("load_dt"), DAY)


def sum_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales, audience, screens and showings of merged rows summed per day and both labels."""
    merged = merge_ops.merge_feeds(feed(spark, sf_dir))
    return sum_measures_op(merged, ["load_dt", *LABELS], SUBSET)


def day_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed rows per UTC arrival day key (yyyyMMdd)."""
    return feed(spark, sf_dir).groupBy(to_day_key("fetched_at").alias("day_key")).agg(F.count(F.lit(1)).alias("n_rows"))


_NO_DAY = ", ".join(c for c in FEED_COLUMNS if c != "load_dt")
_JOIN = (
    "FROM (SELECT * FROM boxoffice_feed WHERE repNationCd IS NULL) l FULL JOIN "
    "(SELECT * FROM boxoffice_feed WHERE multiMovieYn IS NULL) r "
    "ON l.load_dt = r.load_dt AND l.areaCd = r.areaCd AND l.movieCd = r.movieCd"
)

SCAN_DAY_SQL = f"SELECT {_NO_DAY} FROM boxoffice_feed WHERE load_dt = {DAY}"
SCAN_PARTITIONED_SQL = (
    f"SELECT load_dt, multiMovieYn, repNationCd, COUNT(*) AS n_rows FROM ({MERGED_ROWS_SQL}) "
    f"WHERE load_dt = {DAY} GROUP BY ALL"
)
WRITE_PARTITIONED_SQL = f"SELECT * FROM ({MERGED_ROWS_SQL}) WHERE load_dt = {DAY}"
WRITE_SUMMARY_SQL = (
    f"SELECT load_dt, multiMovieYn, {SUM_LIST_SQL} FROM ({MERGED_ROWS_SQL}) WHERE load_dt = {DAY} "
    "GROUP BY load_dt, multiMovieYn"
)
APPEND_PARTITIONED_SQL = f"{WRITE_PARTITIONED_SQL} UNION ALL {WRITE_PARTITIONED_SQL}"
SQL_OVER_VIEWS_SQL = DAILY_FEED_COUNTS_SQL
FILTER_MULTI_FEED_SQL = "SELECT * FROM boxoffice_feed WHERE repNationCd IS NULL"
FILTER_NATION_FEED_SQL = "SELECT * FROM boxoffice_feed WHERE multiMovieYn IS NULL"
FULL_OUTER_JOIN_SQL = (
    "SELECT l.load_dt AS l_load_dt, l.areaCd AS l_areaCd, l.movieCd AS l_movieCd, l.rank AS l_rank, "
    f"r.load_dt AS r_load_dt, r.areaCd AS r_areaCd, r.movieCd AS r_movieCd, r.rank AS r_rank {_JOIN}"
)
COALESCE_COLUMNS_SQL = (
    "SELECT " + ", ".join(f"COALESCE(l.{c}, r.{c}) AS {c}" for c in ("load_dt", "areaCd", "movieCd", "rank", "salesAmt", "audiCnt"))
    + f" {_JOIN}"
)
NVL_SQL = (
    "SELECT " + ", ".join(f"COALESCE(l.{c}, r.{c}) AS {c}" for c in ("load_dt", "areaCd", "movieCd", "salesAmt"))
    + f" {_JOIN}"
)
STAMP_LOAD_DT_SQL = f"SELECT {DAY} AS load_dt, {_NO_DAY} FROM boxoffice_feed WHERE load_dt = {DAY}"
SUM_MEASURES_SQL = (
    "SELECT load_dt, multiMovieYn, repNationCd, "
    + ", ".join(f"CAST(SUM({parsed(m)}) AS DOUBLE) AS sum_{m}" for m in SUBSET)
    + f" FROM ({MERGED_ROWS_SQL}) GROUP BY ALL"
)
DAY_KEY_SQL = (
    "SELECT CAST(strftime((fetched_at AT TIME ZONE 'UTC'), '%Y%m%d') AS INTEGER) AS day_key, COUNT(*) AS n_rows "
    "FROM boxoffice_feed GROUP BY 1"
)
