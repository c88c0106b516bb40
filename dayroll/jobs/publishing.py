"""The publishing pipeline: staging, the daily job, backfills, catch-up, reloads and upserts.

Each job publishes into a fresh root inside the session's shared checkpoint
folder.  Jobs that change an existing published table first lay the given
``published_merged`` table out there, by day and both labels, and then
change that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayroll.jobs.common import feed, fresh_layout, table
from dayroll.jobs.feed_checks import refetch_plan
from dayroll.jobs.merged import LABEL_SUMMARIES_SQL, label_summaries_sql
from dayroll.jobs.movies import LATEST_LIST_SNAPSHOT_SQL
from dayroll.jobs.sql import MERGED_ROWS_SQL, SUM_LIST_SQL, merged_rows_sql, parsed
from dayroll.operators import changes, latest
from dayroll.operators.merge import merge_counts, merge_feeds
from dayroll.operators.repair import LABEL_VALUES
from dayroll.operators.summaries import add_parts, merged_pair_parts
from dayroll.plans import daily, lasting, repaired
from dayroll.plans.layout import LABELS, Layout, read_merged
from dayroll.sources.sinks import overwrite_days
from dayroll.spec import MEASURES, MERGED_COLUMNS

# Parameters the scheduled runs use.
RUN_DAY = 20240318
RANGE_START, RANGE_END = 20240304, 20240414
RELOAD_DAYS = (20240311, 20240312, 20240313, 20240314, 20240315, 20240316, 20240317, 20240401)
APPEND_DAY, APPEND_RUNS = 20240401, 2
UNDO_DAYS = (20240313, 20240401)


def stage_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-stage one day's raw feed rows, replacing any earlier staged copy of that day."""
    layout = fresh_layout(spark, "stage_day")
    return daily.stage_day(spark, feed(spark, sf_dir), layout, RUN_DAY)


def run_day(spark: SparkSession, sf_dir: str, root: str | None = None, days: Sequence[int] = (RUN_DAY,)) -> DataFrame:
    """The daily job for one day: stage, merge, publish merged rows and both summaries."""
    (day,) = days
    return daily.run_day(spark, feed(spark, sf_dir), _layout(spark, root, "run_day"), day)


def _layout(spark: SparkSession, root: str | None, name: str) -> Layout:
    return Layout(root) if root else fresh_layout(spark, name)


def backfill_range(
    spark: SparkSession, sf_dir: str, root: str | None = None, days: Sequence[int] = (RANGE_START, RANGE_END)
) -> DataFrame:
    """The daily job for every day from the first to the last of ``days`` in one go; the range's per-nation summaries."""
    return daily.backfill(spark, feed(spark, sf_dir), _layout(spark, root, "backfill"), min(days), max(days))


def _published_copy(spark: SparkSession, sf_dir: str, name: str) -> tuple[str, str]:
    root = fresh_layout(spark, name).root
    target = f"{root}/published"
    daily.seed_published(spark, table(spark, sf_dir, "published_merged"), target)
    return root, target


def catch_up_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statuses of every area and day of the range; processed area-days are merged and published."""
    root, target = _published_copy(spark, sf_dir, "catch_up")
    return daily.catch_up(
        spark, feed(spark, sf_dir), table(spark, sf_dir, "areas"), target, f"{root}/status",
        RANGE_START, RANGE_END,
    )


def replace_days(
    spark: SparkSession, sf_dir: str, root: str | None = None, days: Sequence[int] = RELOAD_DAYS
) -> DataFrame:
    """Reload chosen days of the merged table under ``root``, or of a copy of the published one, from the feed."""
    target = Layout(root).merged if root else _published_copy(spark, sf_dir, "replace_days")[1]
    return daily.replace_merged_days(spark, feed(spark, sf_dir), target, days)


def append_day_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append one day's merged rows at the table root twice, as repeated append runs do."""
    _, target = _published_copy(spark, sf_dir, "append_day")
    return daily.append_day(spark, feed(spark, sf_dir), target, APPEND_DAY, APPEND_RUNS)


def latest_list_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each ranked list's latest delivery, written as a table that replaces earlier snapshots."""
    return lasting.publish_latest_lists(spark, feed(spark, sf_dir), fresh_layout(spark, "snapshot"))


def _latest_merged(rows: DataFrame) -> DataFrame:
    """The merge over the latest delivery of each list of feed ``rows``, which move once, by day and area."""
    return merge_feeds(latest.latest_list_snapshot(latest.by_area_day(rows)), in_place=True)


def publish_days_to_root(
    spark: SparkSession, sf_dir: str, root: str | None = None, days: Sequence[int] = (RUN_DAY, RUN_DAY + 1, RUN_DAY)
) -> DataFrame:
    """The daily job for chosen days into the lasting tables under ``root``; their rows and sales per day."""
    return lasting.publish_days(spark, feed(spark, sf_dir), _layout(spark, root, "lasting"), days)


def publish_complete_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish fresh merged rows of those area-days whose four lists are all in; the others stay as they were."""
    root, target = _published_copy(spark, sf_dir, "complete_areas")
    fresh = daily.computed(spark, _latest_merged(feed(spark, sf_dir)))
    lacking = daily.computed(spark, refetch_plan(spark, sf_dir))
    return lasting.publish_complete_areas(spark, fresh, lacking, target, f"{root}/held")


def append_summaries_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append one day's label summaries to the stored ones twice, as repeated append runs do."""
    layout = fresh_layout(spark, "append_summaries")
    pairs = daily.computed(spark, merged_pair_parts(feed(spark, sf_dir)))
    both = {dim: add_parts(pairs, ["load_dt", dim], MEASURES) for dim in LABELS}
    for dim, summary in both.items():
        overwrite_days(summary, layout.summary(dim))
    lasting.append_summaries(spark, both, layout, APPEND_DAY, APPEND_RUNS)
    return lasting.read_both_summaries(spark, layout)


def merge_latest_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The merge over each list's latest delivery only."""
    return _latest_merged(feed(spark, sf_dir))


def refetch_fanout_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day: merged rows of the whole feed against merged rows of each list's latest delivery.

    ``extra_rows`` are the rows that exist only because lists were fetched
    again or delivered twice; ``extra_share`` is their share of all merged rows.
    """
    every = merge_counts(feed(spark, sf_dir)).where("n_merged > 0").select("load_dt", "n_merged")
    lists = latest.latest_list_snapshot(latest.spread(feed(spark, sf_dir), "load_dt", "areaCd"))
    of_latest = merge_counts(lists).select("load_dt", F.col("n_merged").alias("n_latest"))
    out = every.join(of_latest, "load_dt", "left").withColumn("n_latest", F.coalesce("n_latest", F.lit(0)).cast("bigint"))
    extra = F.col("n_merged") - F.col("n_latest")
    return out.select("load_dt", "n_merged", "n_latest", extra.alias("extra_rows"),
                      (extra / F.col("n_merged")).alias("extra_share"))


def upsert_merged_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest-delivery merge into the published merged table by day, area and movie."""
    target = _published_copy(spark, sf_dir, "upsert")[1]
    return daily.upsert_by_key(spark, _latest_merged(feed(spark, sf_dir)), target)


def summarize_published(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both label summaries of the published merged table as it is stored, without merging the feed again."""
    return lasting.summarize_stored(spark, _published(spark, sf_dir), fresh_layout(spark, "published_summaries"))


def undo_publication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload chosen days of the published table, then take some of them back to what they held before."""
    layout = fresh_layout(spark, "undo")
    daily.seed_published(spark, _published(spark, sf_dir), layout.merged)
    lasting.summarize_stored(spark, read_merged(spark, layout), layout)
    reloaded = feed(spark, sf_dir).where(F.col("load_dt").isin(*RELOAD_DAYS))
    daily.publish_with_summaries(spark, merge_feeds(reloaded), layout, RELOAD_DAYS)
    return lasting.undo_last_publication(spark, layout, UNDO_DAYS)


def publish_label_directories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All merged rows in directories named after day and labels, for other readers; rows and sales of each directory."""
    root = fresh_layout(spark, "label_directories").merged
    return lasting.write_label_directories(spark, merge_feeds(feed(spark, sf_dir)), root)


def merge_repaired_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One merged row per day, area and film after codes and labels are repaired; rows without a code are set aside."""
    return repaired.publish_repaired(spark, feed(spark, sf_dir), fresh_layout(spark, "repaired"))


def relabel_published(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The published table with the master's film labels, and both label summaries of the days that this changed."""
    layout = fresh_layout(spark, "relabelled")
    daily.seed_published(spark, _published(spark, sf_dir), layout.merged)
    lasting.summarize_stored(spark, read_merged(spark, layout), layout)
    return repaired.relabel_published(spark, table(spark, sf_dir, "movie_info"), layout)


def _published(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "published_merged").select(*MERGED_COLUMNS)


def changed_rows_since_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per movie key of the published days: inserted, deleted, updated or same."""
    old = _published(spark, sf_dir)
    days = [r[0] for r in old.select("load_dt").distinct().collect()]
    new = _latest_merged(feed(spark, sf_dir).where(F.col("load_dt").isin(days)))
    return changes.classify_changes(old, new, MERGED_COLUMNS)


def stale_label_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Published rows filed under a label pair that fresh data no longer gives their key."""
    columns = [*changes.KEY, *LABELS]
    lists = latest.latest_list_snapshot(latest.spread(feed(spark, sf_dir), "load_dt", "areaCd")).select(*columns)
    new = merge_feeds(latest.spread(daily.computed(spark, lists), *changes.KEY), columns=columns)
    return changes.stale_label_rows(table(spark, sf_dir, "published_merged"), new)


# ------------------------------------------------------------------ reference SQL

_COLS = ", ".join(MERGED_COLUMNS)
_DAYS = ", ".join(str(d) for d in RELOAD_DAYS)
_LATEST_MERGED = f"WITH snap AS ({LATEST_LIST_SNAPSHOT_SQL}) {merged_rows_sql('snap')}"

STAGE_DAY_SQL = f"SELECT * FROM boxoffice_feed WHERE load_dt = {RUN_DAY}"
RUN_DAY_SQL = f"SELECT * FROM ({MERGED_ROWS_SQL}) WHERE load_dt = {RUN_DAY}"
BACKFILL_RANGE_SQL = (
    f"SELECT load_dt, repNationCd, {SUM_LIST_SQL} FROM ({MERGED_ROWS_SQL}) "
    f"WHERE load_dt BETWEEN {RANGE_START} AND {RANGE_END} GROUP BY load_dt, repNationCd"
)
CATCH_UP_DAYS_SQL = (
    "WITH cal AS (SELECT a.areaCd, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS load_dt FROM areas a, "
    "generate_series(DATE '2024-03-04', DATE '2024-04-14', INTERVAL 1 DAY) t(d)), "
    "f AS (SELECT cal.areaCd, cal.load_dt, "
    "EXISTS (SELECT 1 FROM published_merged p WHERE p.areaCd = cal.areaCd AND p.load_dt = cal.load_dt) AS done, "
    "EXISTS (SELECT 1 FROM boxoffice_feed b WHERE b.areaCd = cal.areaCd AND b.load_dt = cal.load_dt) AS fed FROM cal), "
    "g AS (SELECT *, NOT done AND NOT fed AS missing FROM f) "
    "SELECT areaCd, load_dt, CASE WHEN done THEN 'done' WHEN missing THEN 'missing' "
    "WHEN COALESCE(MAX(CAST(missing AS INTEGER)) OVER (PARTITION BY areaCd ORDER BY load_dt "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 1 THEN 'blocked' ELSE 'processed' END AS status FROM g"
)
REPLACE_DAYS_SQL = (
    f"SELECT {_COLS} FROM published_merged WHERE load_dt NOT IN ({_DAYS}) "
    f"UNION ALL SELECT {_COLS} FROM ({MERGED_ROWS_SQL}) WHERE load_dt IN ({_DAYS})"
)
APPEND_DAY_RERUN_SQL = (
    f"SELECT {_COLS} FROM published_merged "
    + "".join(f"UNION ALL SELECT {_COLS} FROM ({MERGED_ROWS_SQL}) WHERE load_dt = {APPEND_DAY} " for _ in range(APPEND_RUNS))
)
MERGE_LATEST_FEEDS_SQL = _LATEST_MERGED
UPSERT_MERGED_BY_KEY_SQL = (
    f"WITH snap AS ({LATEST_LIST_SNAPSHOT_SQL}), src AS (SELECT * FROM ({merged_rows_sql('snap')}) "
    "WHERE movieCd IS NOT NULL) "
    f"SELECT {_COLS} FROM src UNION ALL SELECT {_COLS} FROM published_merged t WHERE NOT EXISTS ("
    "SELECT 1 FROM src WHERE src.load_dt = t.load_dt AND src.areaCd = t.areaCd AND src.movieCd = t.movieCd)"
)
CHANGED_ROWS_SINCE_PUBLISH_SQL = (
    f"WITH snap AS ({LATEST_LIST_SNAPSHOT_SQL}), "
    f"n AS (SELECT DISTINCT * FROM ({merged_rows_sql('snap')}) WHERE movieCd IS NOT NULL), "
    f"o AS (SELECT DISTINCT {_COLS} FROM published_merged WHERE movieCd IS NOT NULL), "
    "k AS (SELECT load_dt, areaCd, movieCd FROM o UNION SELECT load_dt, areaCd, movieCd FROM n), "
    "only_o AS (SELECT * FROM o EXCEPT SELECT * FROM n), only_n AS (SELECT * FROM n EXCEPT SELECT * FROM o) "
    "SELECT k.load_dt, k.areaCd, k.movieCd, CASE "
    "WHEN NOT EXISTS (SELECT 1 FROM o WHERE o.load_dt = k.load_dt AND o.areaCd = k.areaCd AND o.movieCd = k.movieCd) THEN 'inserted' "
    "WHEN NOT EXISTS (SELECT 1 FROM n WHERE n.load_dt = k.load_dt AND n.areaCd = k.areaCd AND n.movieCd = k.movieCd) THEN 'deleted' "
    "WHEN EXISTS (SELECT 1 FROM only_o x WHERE x.load_dt = k.load_dt AND x.areaCd = k.areaCd AND x.movieCd = k.movieCd) "
    "OR EXISTS (SELECT 1 FROM only_n x WHERE x.load_dt = k.load_dt AND x.areaCd = k.areaCd AND x.movieCd = k.movieCd) "
    "THEN 'updated' ELSE 'same' END AS change FROM k "
    "WHERE k.load_dt IN (SELECT load_dt FROM published_merged)"
)
STALE_LABEL_ROWS_SQL = (
    f"WITH snap AS ({LATEST_LIST_SNAPSHOT_SQL}), n AS (SELECT * FROM ({merged_rows_sql('snap')}) WHERE movieCd IS NOT NULL) "
    "SELECT o.load_dt, o.areaCd, o.movieCd, o.multiMovieYn AS old_multi, o.repNationCd AS old_nation, "
    "(SELECT COUNT(*) FROM n WHERE n.load_dt = o.load_dt AND n.areaCd = o.areaCd AND n.movieCd = o.movieCd) AS n_new "
    "FROM published_merged o WHERE o.movieCd IS NOT NULL "
    "AND EXISTS (SELECT 1 FROM n WHERE n.load_dt = o.load_dt AND n.areaCd = o.areaCd AND n.movieCd = o.movieCd) "
    "AND NOT EXISTS (SELECT 1 FROM n WHERE n.load_dt = o.load_dt AND n.areaCd = o.areaCd AND n.movieCd = o.movieCd "
    "AND n.multiMovieYn IS NOT DISTINCT FROM o.multiMovieYn AND n.repNationCd IS NOT DISTINCT FROM o.repNationCd)"
)
REFETCH_FANOUT_SHARE_SQL = (
    f"WITH snap AS ({LATEST_LIST_SNAPSHOT_SQL}), "
    f"e AS (SELECT load_dt, COUNT(*) AS n FROM ({MERGED_ROWS_SQL}) GROUP BY 1), "
    f"l AS (SELECT load_dt, COUNT(*) AS n FROM ({merged_rows_sql('snap')}) GROUP BY 1) "
    "SELECT e.load_dt, e.n AS n_merged, COALESCE(l.n, 0) AS n_latest, e.n - COALESCE(l.n, 0) AS extra_rows, "
    "(e.n - COALESCE(l.n, 0)) * 1.0 / e.n AS extra_share FROM e LEFT JOIN l ON e.load_dt = l.load_dt"
)
APPEND_SUMMARIES_RERUN_SQL = f"WITH s AS ({LABEL_SUMMARIES_SQL}) SELECT * FROM s " + "".join(
    f"UNION ALL SELECT * FROM s WHERE load_dt = {APPEND_DAY} " for _ in range(APPEND_RUNS)
)
SUMMARIZE_PUBLISHED_SQL = label_summaries_sql("published_merged")
_KEPT = ", ".join(str(d) for d in RELOAD_DAYS if d not in UNDO_DAYS)
UNDO_PUBLICATION_SQL = (
    f"SELECT {_COLS} FROM published_merged WHERE load_dt NOT IN ({_KEPT}) "
    f"UNION ALL SELECT {_COLS} FROM ({MERGED_ROWS_SQL}) WHERE load_dt IN ({_KEPT})"
)
PUBLISH_LABEL_DIRECTORIES_SQL = (
    "SELECT 'load_dt=' || load_dt || '/' || "
    + " || '/' || ".join(f"'{c}=' || COALESCE(NULLIF({c}, ''), '__HIVE_DEFAULT_PARTITION__')" for c in LABELS)
    + f" AS directory, COUNT(*) AS n_rows, CAST(SUM({parsed('salesAmt')}) AS DOUBLE) AS sales FROM ({MERGED_ROWS_SQL}) GROUP BY 1"
)

_ONE_LABEL = {
    c: f"CASE WHEN upper(trim({c})) IN ({', '.join(repr(v) for v in values)}) THEN upper(trim({c})) END" for c, values in LABEL_VALUES.items()
}
_FIRST_VALUES = ", ".join(
    f"first({c} ORDER BY kind, fetched_at DESC, request_id DESC, rnum) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in MERGED_COLUMNS[3:]
)
MERGE_REPAIRED_FEED_SQL = (
    "WITH t AS (SELECT trim(movieNm) AS title, min(trim(movieCd)) AS code FROM boxoffice_feed "
    "WHERE trim(movieNm) <> '' AND trim(movieCd) <> '' GROUP BY 1 HAVING COUNT(DISTINCT trim(movieCd)) = 1), "
    "c AS (SELECT f.* REPLACE (COALESCE(NULLIF(trim(movieCd), ''), t.code) AS movieCd, "
    + ", ".join(f"{label} AS {c}" for c, label in _ONE_LABEL.items())
    + ") FROM boxoffice_feed f LEFT JOIN t ON trim(f.movieNm) = t.title), "
    "k AS (SELECT *, CASE WHEN multiMovieYn IS NOT NULL AND repNationCd IS NULL THEN 0 "
    "WHEN multiMovieYn IS NULL AND repNationCd IS NOT NULL THEN 1 ELSE 2 END AS kind FROM c WHERE movieCd IS NOT NULL) "
    f"SELECT load_dt, areaCd, movieCd, {_FIRST_VALUES} FROM k GROUP BY load_dt, areaCd, movieCd"
)
RELABEL_PUBLISHED_SQL = (
    "WITH m AS (SELECT * FROM movie_info QUALIFY row_number() OVER (PARTITION BY trim(movieCd) ORDER BY updated_at DESC, movieCd) = 1) "
    "SELECT p.* EXCLUDE (published_at) REPLACE ("
    + ", ".join(f"COALESCE(m.{c}, p.{c}) AS {c}" for c in LABELS)
    + ") FROM published_merged p LEFT JOIN m ON trim(p.movieCd) = trim(m.movieCd)"
)
