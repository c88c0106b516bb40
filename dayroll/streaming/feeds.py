"""Streaming jobs over the arriving feed.

Feed files land in an append-only folder.  Every job reads them with
``readStream`` and a declared schema, keeps its progress in a checkpoint
folder, and is written so that stopping and restarting at any point gives
the same final tables:

* *recompute jobs* (:func:`incremental_refresh`, :func:`latest_lists`) land
  each micro-batch as a version of its own, then rebuild the days it touches
  from all their landed rows — reading only those day directories — and
  replace the days' outputs.  A replayed batch lands over itself and rebuilds
  the same days, so nothing is lost or counted twice, and late rows simply
  change their own day.  Days that many batches touched are compacted;
* *append jobs* (:func:`distinct_rows`) use Spark's exactly-once file sink
  with bounded de-duplication state;
* *tally jobs* (:func:`late_rows`, :func:`hourly_arrivals`) write each
  micro-batch's partial result under its batch id with an overwrite, so a
  replayed batch replaces its own earlier output; the final answer sums
  the partials.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayroll.functions.dates import day_start
from dayroll.functions.parsing import SUM_TYPE, parse_number
from dayroll.operators.latest import latest_list_snapshot
from dayroll.operators.merge import merge_feeds
from dayroll.plans.daily import publish_with_summaries, replace_days_of
from dayroll.plans.layout import LABELS, Layout, read_summary
from dayroll.sources.tables import scan_partitioned
from dayroll.sources.versions import PLAIN, day_versions, publish, read_version, scan_versions, write_version
from dayroll.spec import DEFAULT_SPEC, FEED_SCHEMA, BoxOfficeSpec


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = FEED_SCHEMA,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Arriving Parquet files of ``folder`` as a stream (declared schema, optional file name filter)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def landing_of(spark: SparkSession, table_path: str, schema: T.StructType) -> tuple[str, str | None]:
    """Folder and file-name filter to stream a table from.

    A table stored as a directory of part files is streamed from that
    directory; a table stored as one Parquet file is streamed from its
    parent folder, filtered to that file name.  The choice uses the
    reader's file listing only.
    """
    path = table_path.rstrip("/")
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.split("/")[-1]):
        parent, name = path.rsplit("/", 1) if "/" in path else (".", path)
        return parent, name
    return path, None


def run_until_caught_up(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now through ``foreachBatch``, then stop."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


_STAGED_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
MOST_PARTS = 16


def compact_landed(spark: SparkSession, landed: str, most: int = MOST_PARTS, but: str = "") -> None:
    """Rewrite the days that more than ``most`` versions hold as one version, leaving out version ``but``.

    A landing table has no plain day directories.
    """
    crowded = {
        day: [v for v in versions if v not in (but, PLAIN)] for day, versions in day_versions(spark, landed).items() if len(versions) > most
    }
    if not crowded:
        return
    rows = read_version(spark, landed, sorted({v for versions in crowded.values() for v in versions}), FEED_SCHEMA)
    live = reduce(Column.__or__, ((F.col("load_dt") == day) & F.col("version").isin(versions) for day, versions in crowded.items()))
    publish(spark, {landed: write_version(rows.where(live).drop("version"), landed)}, crowded)


def land_batch(batch: DataFrame, landed: str, batch_id: int) -> tuple[list[int], DataFrame]:
    """Land one micro-batch; return the days it touches, and all landed rows of these days.

    A replayed batch replaces what it landed before.  Only day keys reach the driver.
    """
    session, version = batch.sparkSession, f"batch-{batch_id}"
    compact_landed(session, landed, but=version)
    write_version(batch, landed, version=version)
    days = sorted(int(r[0]) for r in read_version(session, landed, [version], FEED_SCHEMA).select("load_dt").distinct().collect())
    if days:
        publish(session, {landed: version}, days, replaces=False)
    return days, scan_versions(session, landed, FEED_SCHEMA).where(F.col("load_dt").isin(days))


def incremental_refresh(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    spec: BoxOfficeSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Keep merged rows and both label summaries current as feed files arrive.

    Each micro-batch is landed in ``<layout root>/landed``; the days it
    touches are merged again from all their landed rows (only those day
    directories are read) and their merged rows and summaries are
    replaced.  Returns the stored per-nation summaries.
    """

    landed = f"{layout.root.rstrip('/')}/landed"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        days, rows = land_batch(batch, landed, batch_id)
        if days:
            publish_with_summaries(batch.sparkSession, merge_feeds(rows, spec), layout, days, spec)

    stream = read_landing(spark, folder, FEED_SCHEMA, file_glob, max_files_per_trigger)
    run_until_caught_up(stream, checkpoint, refresh)
    return read_summary(spark, layout, LABELS[1])


def latest_lists(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep a table of each ranked list's latest delivery current as feed rows arrive.

    Each micro-batch is landed in ``<table>_landed``; each day it
    touches has its snapshot rebuilt from all landed rows of that day, so a
    newer delivery replaces the older one whatever the batching.
    """
    landed = f"{table.rstrip('/')}_landed"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        days, rows = land_batch(batch, landed, batch_id)
        if days:
            lists = latest_list_snapshot(rows.repartitionByRange("load_dt", "areaCd"))
            replace_days_of(batch.sparkSession, lists, table, days, by_day=True)

    stream = read_landing(spark, folder, FEED_SCHEMA, file_glob, max_files_per_trigger)
    run_until_caught_up(stream, checkpoint, refresh)
    return scan_versions(spark, table, FEED_SCHEMA)


def distinct_rows(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream feed rows into a staging table, each distinct row once, in whatever order files arrive.

    Rows are told apart by request id and position.  Each micro-batch is
    compared with the stored rows of the days it touches and written to a
    folder of its own, which a replay of the batch replaces.
    """
    names = [f.name for f in FEED_SCHEMA.fields]

    def land(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        days = [r[0] for r in batch.select("load_dt").distinct().collect()]
        if not days:
            return
        stored = scan_partitioned(session, table, _STAGED_SCHEMA, missing_ok=True)
        earlier = stored.where(F.col("load_dt").isin(days) & (F.col("batch_id") != batch_id))
        fresh = batch.dropDuplicates(["request_id", "rnum"]).join(
            earlier.select("request_id", "rnum"), ["request_id", "rnum"], "left_anti"
        )
        fresh.select(*names).write.mode("overwrite").partitionBy("load_dt").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    stream = read_landing(spark, folder, FEED_SCHEMA, file_glob, max_files_per_trigger)
    run_until_caught_up(stream, checkpoint, land)
    return scan_partitioned(spark, table, _STAGED_SCHEMA, names, missing_ok=True)


_TALLY_SCHEMA = T.StructType([
    T.StructField("load_dt", T.IntegerType()),
    T.StructField("n_accepted", T.LongType()),
    T.StructField("n_late", T.LongType()),
    T.StructField("sum_audiCnt", T.DecimalType(38, SUM_TYPE.scale)),
    T.StructField("batch_id", T.LongType()),
])
_GRAIN_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("areaCd", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def _batch_partitioned(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output under ``batch_id=<id>``, replacing an earlier attempt of it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def late_rows(
    spark: SparkSession,
    folder: str,
    root: str,
    checkpoint: str,
    grace_days: int = 2,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Accept rows fetched before 00:00 UTC ``grace_days`` after their day; set the rest aside.

    Late rows go to ``<root>/late``; per-batch tallies of accepted and late
    rows and the exact accepted audience go to ``<root>/tallies``.  Returns
    per day: accepted rows, late rows and the accepted audience.
    """
    deadline = F.unix_micros(day_start("load_dt")) + F.lit(grace_days * 86_400_000_000)
    is_late = F.unix_micros(F.col("fetched_at")) >= deadline

    def tally(batch: DataFrame, batch_id: int) -> None:
        _batch_partitioned(batch.where(is_late), f"{root}/late", batch_id)
        counts = batch.groupBy("load_dt").agg(
            F.count(F.when(~is_late, 1)).alias("n_accepted"),
            F.count(F.when(is_late, 1)).alias("n_late"),
            F.sum(F.when(~is_late, parse_number("audiCnt", SUM_TYPE))).alias("sum_audiCnt"),
        )
        _batch_partitioned(counts, f"{root}/tallies", batch_id)

    stream = read_landing(spark, folder, FEED_SCHEMA, file_glob, max_files_per_trigger)
    run_until_caught_up(stream, checkpoint, tally)
    tallies = scan_partitioned(spark, f"{root}/tallies", _TALLY_SCHEMA, missing_ok=True)
    return tallies.groupBy("load_dt").agg(
        F.sum("n_accepted").alias("n_accepted"),
        F.sum("n_late").alias("n_late"),
        F.sum("sum_audiCnt").cast("double").alias("sum_audiCnt"),
    )


def hourly_arrivals(
    spark: SparkSession,
    folder: str,
    root: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Arrivals per one-hour window of ``fetched_at``: rows, distinct requests, distinct areas.

    Each micro-batch is reduced to (window, request, area) counts, which is
    what the distinct counts need and far smaller than the rows.
    """

    def tally(batch: DataFrame, batch_id: int) -> None:
        grains = batch.groupBy(
            F.window("fetched_at", "1 hour").start.alias("window_start"), "request_id", "areaCd"
        ).agg(F.count(F.lit(1)).alias("n"))
        _batch_partitioned(grains, f"{root}/grains", batch_id)

    stream = read_landing(spark, folder, FEED_SCHEMA, file_glob, max_files_per_trigger)
    run_until_caught_up(stream, checkpoint, tally)
    grains = scan_partitioned(spark, f"{root}/grains", _GRAIN_SCHEMA, missing_ok=True)
    return grains.groupBy("window_start").agg(
        F.sum("n").alias("n_rows"),
        F.countDistinct("request_id").alias("n_requests"),
        F.countDistinct("areaCd").alias("n_areas"),
    )
