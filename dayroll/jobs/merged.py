"""Merged rows and the label summaries read off them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayroll.jobs.common import feed, fresh_layout
from dayroll.jobs.sql import MERGED_ROWS_SQL, SUM_LIST_SQL, parsed
from dayroll.operators import merge as merge_ops
from dayroll.operators import summaries
from dayroll.plans.daily import publish_merged
from dayroll.plans.layout import LABELS, read_merged, read_summary
from dayroll.sources.sinks import append_partitioned
from dayroll.spec import MEASURES, MERGED_COLUMNS


def merge_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the two label feeds of every movie, area and day; publish by day and both labels."""
    layout = fresh_layout(spark, "merge_feeds")
    publish_merged(merge_ops.merge_feeds(feed(spark, sf_dir)), layout.merged)
    return read_merged(spark, layout)


def summarize_by_multi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 14 measure sums per day and film category label, one file set per day."""
    return _summary_job(spark, sf_dir, LABELS[0])


def summarize_by_nation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 14 measure sums per day and nation label, one file set per day."""
    return _summary_job(spark, sf_dir, LABELS[1])


def _summary_job(spark: SparkSession, sf_dir: str, dimension: str) -> DataFrame:
    layout = fresh_layout(spark, f"summary-{dimension}")
    append_partitioned(summaries.summarize_merged(feed(spark, sf_dir), dimension), layout.summary(dimension), ("load_dt",))
    return read_summary(spark, layout, dimension)


def label_summaries_one_pass(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both label summaries from one aggregation, as (load_dt, dimension, label, sums)."""
    return summaries.summaries_of_pairs(summaries.merged_pair_parts(feed(spark, sf_dir)))


def summarize_by_area_nation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 14 measure sums per day, area and nation label."""
    return summaries.summarize_merged(feed(spark, sf_dir), LABELS[1], by=["areaCd"])


def label_pair_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merged row count, sales and audience per day and pair of both labels."""
    counted, measures = feed(spark, sf_dir).withColumn("n_rows", F.lit(1)), ["n_rows", "salesAmt", "audiCnt"]
    parts = summaries.merged_pair_parts(counted, measures=measures)
    sums = summaries.add_parts(parts, ["load_dt", *LABELS], measures)
    return sums.select("load_dt", *LABELS, F.col("sum_n_rows").cast("bigint").alias("n_rows"), "sum_salesAmt", "sum_audiCnt")


def summary_totals_agree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day and measure, whether the two label summaries have equal totals."""
    return summaries.totals_of_pairs(summaries.merged_pair_parts(feed(spark, sf_dir)))


def leading_multi_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day, the film category label(s) with the highest summed sales."""
    return summaries.leading_segment(summaries.summarize_merged(feed(spark, sf_dir), LABELS[0]), LABELS[0])


def leading_nation_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day, the nation label(s) with the highest summed sales."""
    return summaries.leading_segment(summaries.summarize_merged(feed(spark, sf_dir), LABELS[1]), LABELS[1])


def leading_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day and label dimension, the label(s) with the highest summed sales."""
    return summaries.leading_segment(label_summaries_one_pass(spark, sf_dir), "label", by=("dimension",))


def merge_match_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day: merged rows, matched pairs, and rows from one feed alone."""
    return merge_ops.merge_counts(feed(spark, sf_dir))


def preview_merged(spark: SparkSession, sf_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` merged rows in a fixed order (every column ascending, NULLs first).

    Counting tells which days these rows are from; no others are merged.
    """
    rows, last, found = feed(spark, sf_dir), None, 0
    for day in merge_ops.merge_counts(rows).orderBy(F.col("load_dt").asc_nulls_first()).collect():  # a row for each day
        last, found = day.load_dt, found + day.n_merged
        if found >= n:
            break
    first_days = rows.where(F.col("load_dt").isNull() | (F.col("load_dt") <= F.lit(last)))
    return merge_ops.preview(merge_ops.merge_feeds(first_days), n, MERGED_COLUMNS)


def preview_summaries(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of each label summary by day and label (NULL first), to look at."""
    both = label_summaries_one_pass(spark, sf_dir)
    order = Window.partitionBy("dimension").orderBy("load_dt", F.col("label").asc_nulls_first())
    return both.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= n).drop("_n")


MERGED_ROWS = MERGED_ROWS_SQL

SUMMARY_BY_MULTI_SQL = (
    f"SELECT load_dt, multiMovieYn, {SUM_LIST_SQL} FROM ({MERGED_ROWS_SQL}) GROUP BY load_dt, multiMovieYn"
)
SUMMARY_BY_NATION_SQL = (
    f"SELECT load_dt, repNationCd, {SUM_LIST_SQL} FROM ({MERGED_ROWS_SQL}) GROUP BY load_dt, repNationCd"
)
SUMMARY_BY_AREA_NATION_SQL = (
    f"SELECT load_dt, areaCd, repNationCd, {SUM_LIST_SQL} FROM ({MERGED_ROWS_SQL}) "
    "GROUP BY load_dt, areaCd, repNationCd"
)


def label_summaries_sql(merged: str) -> str:
    """Both label summaries of a table of merged rows."""
    return " UNION ALL ".join(
        f"SELECT load_dt, '{dim}' AS dimension, {dim} AS label, {SUM_LIST_SQL} FROM {merged} GROUP BY load_dt, {dim}" for dim in LABELS
    )


LABEL_SUMMARIES_SQL = label_summaries_sql(f"({MERGED_ROWS_SQL})")
LABEL_PAIR_TOTALS_SQL = (
    f"SELECT load_dt, multiMovieYn, repNationCd, COUNT(*) AS n_rows, "
    f"CAST(SUM({parsed('salesAmt')}) AS DOUBLE) AS sum_salesAmt, "
    f"CAST(SUM({parsed('audiCnt')}) AS DOUBLE) AS sum_audiCnt "
    f"FROM ({MERGED_ROWS_SQL}) GROUP BY load_dt, multiMovieYn, repNationCd"
)
PREVIEW_SUMMARIES_SQL = (
    f"SELECT * FROM ({LABEL_SUMMARIES_SQL}) "
    "QUALIFY ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY load_dt, label NULLS FIRST) <= 20"
)


def _day_totals_cte(name: str, dim: str) -> str:
    group_sums = ", ".join(f"SUM({parsed(x)}) AS {x}" for x in MEASURES)
    day_totals = ", ".join(f"SUM({x}) AS {x}" for x in MEASURES)
    return (
        f"{name} AS (SELECT load_dt, {day_totals} FROM "
        f"(SELECT load_dt, {dim}, {group_sums} FROM ({MERGED_ROWS_SQL}) GROUP BY load_dt, {dim}) "
        f"GROUP BY load_dt)"
    )


SUMMARY_TOTALS_AGREE_SQL = (
    f"WITH {_day_totals_cte('tm', 'multiMovieYn')}, {_day_totals_cte('tn', 'repNationCd')} "
    + " UNION ALL ".join(
        f"SELECT tm.load_dt, '{x}' AS measure, CAST(tm.{x} AS DOUBLE) AS total_multi, "
        f"CAST(tn.{x} AS DOUBLE) AS total_nation, "
        f"COALESCE(tm.{x} = tn.{x}, tm.{x} IS NULL AND tn.{x} IS NULL) AS agree "
        f"FROM tm JOIN tn ON tm.load_dt = tn.load_dt"
        for x in MEASURES
    )
)


def _leading_sql(dim: str) -> str:
    return (
        f"WITH s AS (SELECT load_dt, {dim}, CAST(SUM({parsed('salesAmt')}) AS DOUBLE) AS sum_salesAmt "
        f"FROM ({MERGED_ROWS_SQL}) GROUP BY load_dt, {dim}), "
        f"f AS (SELECT * FROM s WHERE {dim} IS NOT NULL AND sum_salesAmt IS NOT NULL) "
        f"SELECT load_dt, {dim}, sum_salesAmt FROM f "
        f"WHERE sum_salesAmt = (SELECT MAX(sum_salesAmt) FROM f f2 WHERE f2.load_dt = f.load_dt)"
    )


LEADING_MULTI_LABEL_SQL = _leading_sql("multiMovieYn")
LEADING_NATION_LABEL_SQL = _leading_sql("repNationCd")

MERGE_MATCH_STATS_SQL = (
    "WITH l AS (SELECT * FROM boxoffice_feed WHERE repNationCd IS NULL), "
    "r AS (SELECT * FROM boxoffice_feed WHERE multiMovieYn IS NULL), "
    "j AS (SELECT COALESCE(l.load_dt, r.load_dt) AS load_dt, "
    "CASE WHEN l.load_dt IS NOT NULL AND r.load_dt IS NOT NULL THEN 'matched' "
    "WHEN l.load_dt IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS how "
    "FROM l FULL JOIN r ON l.load_dt = r.load_dt AND l.areaCd = r.areaCd AND l.movieCd = r.movieCd), "
    "d AS (SELECT DISTINCT load_dt FROM boxoffice_feed) "
    "SELECT d.load_dt, COUNT(j.how) AS n_merged, COUNT(*) FILTER (WHERE j.how = 'matched') AS n_matched, "
    "COUNT(*) FILTER (WHERE j.how = 'left_only') AS n_left_only, "
    "COUNT(*) FILTER (WHERE j.how = 'right_only') AS n_right_only "
    "FROM d LEFT JOIN j ON d.load_dt = j.load_dt GROUP BY d.load_dt"
)

PREVIEW_MERGED_SQL = (
    f"SELECT * FROM ({MERGED_ROWS_SQL}) ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in MERGED_COLUMNS)
    + " LIMIT 50"
)

LEADING_SEGMENT_SQL = (
    f"SELECT load_dt, 'multiMovieYn' AS dimension, multiMovieYn AS label, sum_salesAmt FROM ({LEADING_MULTI_LABEL_SQL}) "
    f"UNION ALL SELECT load_dt, 'repNationCd', repNationCd, sum_salesAmt FROM ({LEADING_NATION_LABEL_SQL})"
)
