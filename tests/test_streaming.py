"""Streams fed file by file, stopped and restarted, compared with the batch answers."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from dayroll.operators.latest import latest_list_snapshot
from dayroll.operators.merge import merge_feeds
from dayroll.operators.summaries import summarize_by
from dayroll.plans.layout import Layout
from dayroll.spec import FEED_SCHEMA
from dayroll.streaming import feeds
from tests.feedmaker import feed_df, row, two_feeds

D1, D2, D3 = 20240311, 20240312, 20240313


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def arrivals():
    """Made-up arrivals: day 1's right feed comes late, in the third file, with a copy."""
    first = [r for r in two_feeds(D1) if r[-1] is None]  # left feed of D1 only
    late = [r for r in two_feeds(D1) if r[-1] is not None]
    late = [row(r[0] + 100, D1, "A", r[8], nation="K", rnum=r[4],
                fetched=dt.datetime(2024, 3, 15, 9, 0)) for r in late]
    second = two_feeds(D2, first_id=10) + [row(30, D2, "B", "m5", multi="Y")]
    third = late + late[:1] + two_feeds(D3, first_id=40)
    return [first, second, third]


def land(spark, folder, batch, n):
    feed_df(spark, batch).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"arrival={n}"))


def test_refresh_converges_with_restarts(spark):
    root = tempfile.mkdtemp(prefix="dayroll-stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    layout = Layout(os.path.join(root, "out"))
    ckpt = os.path.join(root, "ckpt")
    files = arrivals()
    for i, batch in enumerate(files):
        land(spark, landing, batch, i)
        result = feeds.incremental_refresh(spark, landing, layout, ckpt, max_files_per_trigger=1)
    everything = feed_df(spark, [r for b in files for r in b])
    expected = summarize_by(merge_feeds(everything), "repNationCd")
    assert rows_of(result.select(*expected.columns)) == rows_of(expected)
    again = feeds.incremental_refresh(spark, landing, layout, ckpt)
    assert rows_of(again.select(*expected.columns)) == rows_of(expected)
    d1 = [r for r in again.collect() if r.load_dt == D1]
    assert {r.repNationCd for r in d1} == {"K"}  # the late right feed was merged into day 1


def test_distinct_rows_emits_each_row_once(spark):
    root = tempfile.mkdtemp(prefix="dayroll-distinct-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    files = arrivals()
    for i, batch in enumerate(files):
        land(spark, landing, batch, i)
        out = feeds.distinct_rows(spark, landing, os.path.join(root, "staged"), os.path.join(root, "ckpt"))
    everything = feed_df(spark, [r for b in files for r in b])
    assert rows_of(out) == rows_of(everything.distinct().select(*out.columns))


def test_latest_lists_and_late_rows_with_restarts(spark):
    root = tempfile.mkdtemp(prefix="dayroll-latest-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    files = arrivals()
    # A refetch of D2's left list with corrected numbers arrives last.
    files.append([row(60, D2, "A", "m1", multi="N", rnum="1", fetched=dt.datetime(2024, 3, 16), salesAmt="55")])
    for i, batch in enumerate(files):
        land(spark, landing, batch, i)
        snap = feeds.latest_lists(spark, landing, os.path.join(root, "table"), os.path.join(root, "ck1"),
                                  max_files_per_trigger=1)
        late = feeds.late_rows(spark, landing, os.path.join(root, "late"), os.path.join(root, "ck2"),
                               max_files_per_trigger=1)
    everything = feed_df(spark, [r for b in files for r in b])
    assert rows_of(snap) == rows_of(latest_list_snapshot(everything))
    counts = {r.load_dt: (r.n_accepted, r.n_late) for r in late.collect()}
    assert counts[D1] == (2, 3)  # three late right-feed rows (one a copy)
    assert counts[D2] == (5, 1)
    late_rows = spark.read.parquet(os.path.join(root, "late", "late"))
    assert late_rows.count() == 4


def test_monitor_and_hourly_windows_converge(spark, sf001):
    from dayroll.spec import FETCH_LOG_SCHEMA
    from dayroll.streaming.fetches import request_monitor

    root = tempfile.mkdtemp(prefix="dayroll-monitor-")
    log_landing, feed_landing = os.path.join(root, "log"), os.path.join(root, "feed")
    log = spark.read.schema(FETCH_LOG_SCHEMA).parquet(f"{sf001}/fetch_log.parquet")
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{sf001}/boxoffice_feed.parquet")
    # Split the real tables into three arrivals by time, each read by a restarted stream.
    cuts = [dt.datetime(2024, 3, 18), dt.datetime(2024, 4, 2), dt.datetime(2100, 1, 1)]
    lo = dt.datetime(2000, 1, 1)
    for i, hi in enumerate(cuts):
        log.where((F.col("responded_at") >= lo) & (F.col("responded_at") < hi)).write.parquet(f"{log_landing}/part={i}")
        feed.where((F.col("fetched_at") >= lo) & (F.col("fetched_at") < hi)).write.parquet(f"{feed_landing}/part={i}")
        lo = hi
        monitor = request_monitor(spark, log_landing, os.path.join(root, "per_day"), os.path.join(root, "ck1"))
        hourly = feeds.hourly_arrivals(spark, feed_landing, os.path.join(root, "hourly"), os.path.join(root, "ck2"))
    expected_monitor = log.groupBy("load_dt").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("result_code") == "OK", 1)).alias("n_ok"),
        F.count(F.when(F.col("result_code") == "EMPTY", 1)).alias("n_empty"),
        F.count(F.when(F.col("result_code") == "ERROR", 1)).alias("n_error"),
        F.max("responded_at").alias("last_response"),
    )
    assert rows_of(monitor.select(*expected_monitor.columns)) == rows_of(expected_monitor)
    expected_hourly = feed.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("request_id").alias("n_requests"),
        F.countDistinct("areaCd").alias("n_areas"),
    )
    assert rows_of(hourly.select(*expected_hourly.columns)) == rows_of(expected_hourly)


def test_distinct_rows_keeps_older_rows_of_later_files(spark):
    root = tempfile.mkdtemp(prefix="dayroll-order-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    new, old = row(9, D1, "A", "m9", multi="N", fetched=dt.datetime(2024, 3, 9)), row(3, D1, "A", "m3", multi="N")
    for i, batch in enumerate([[new], [old, new]]):
        land(spark, landing, batch, i)
        out = feeds.distinct_rows(spark, landing, os.path.join(root, "staged"), os.path.join(root, "ckpt"))
    assert sorted(r["request_id"] for r in out.collect()) == [3, 9]


def test_landed_batches_are_compacted(spark, tmp_path, monkeypatch):
    """Many small batches leave few files to read, lose nothing, and may be replayed."""
    landed = str(tmp_path / "landed")
    monkeypatch.setattr(feeds.compact_landed, "__defaults__", (3, ""))
    batches = [feed_df(spark, [row(i, D1 if i % 3 else D2, "A", f"m{i}", multi="Y")]) for i in range(9)]
    for i, batch in enumerate(batches):
        for _ in range(1 + (i in (4, 8))):  # some are replayed
            days, rows = feeds.land_batch(batch, landed, i)
            assert days == [D1 if i % 3 else D2]
            assert sorted(r.request_id for r in rows.collect()) == [k for k in range(i + 1) if bool(k % 3) == bool(i % 3)]
    assert max(map(len, feeds.day_versions(spark, landed).values())) <= 4
