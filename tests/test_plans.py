"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import os
import re
import tempfile

from pyspark.sql import functions as F

from dayroll.jobs import movies, publishing
from dayroll.operators import analytics, changes, quality
from dayroll.operators.latest import by_area_day, latest_list_snapshot, movie_day_values
from dayroll.operators.merge import merge_feeds
from dayroll.operators.summaries import summarize_by
from dayroll.plans import daily, lasting
from dayroll.plans.layout import Layout, read_merged
from dayroll.sources.tables import read_table
from dayroll.spec import MERGED_COLUMNS
from tests.feedmaker import feed_df, two_feeds


@contextlib.contextmanager
def no_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_summary_prunes_columns_and_stays_in_the_jvm(spark, sf001):
    feed = read_table(spark, sf001, "boxoffice_feed")
    plan = final_plan(summarize_by(merge_feeds(feed), "repNationCd"))
    assert "movieNm" not in plan and "fetched_at" not in plan and "request_id" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "partial_sum" in plan


def test_merge_shuffles_each_full_row_once(spark, sf001):
    feed = read_table(spark, sf001, "boxoffice_feed")
    for rows in (merge_feeds(feed), summarize_by(merge_feeds(feed), "repNationCd")):
        with no_broadcast(spark):
            plan = final_plan(rows)
        assert plan.count("SortMergeJoin") == 2 and "ShuffledHashJoin" not in plan and "FullOuter" not in plan
        assert plan.count("ReusedExchange") == 1  # the right side's rows, read by both joins
        assert plan.count("FileScan parquet") == 4


def test_latest_deliveries_move_each_row_once(spark, sf001):
    feed = read_table(spark, sf001, "boxoffice_feed")
    for rows in (feed, feed.repartitionByRange("load_dt", "areaCd")):
        with no_broadcast(spark):
            plan = final_plan(latest_list_snapshot(rows))
        assert plan.count("Exchange ") == 1 and "Join" not in plan and "Aggregate" not in plan


def test_merging_latest_deliveries_moves_each_row_once(spark, sf001):
    with no_broadcast(spark):
        plan = final_plan(publishing.merge_latest_feeds(spark, sf001))
    assert plan.count("Exchange ") == 1 and "Join" not in plan and "latest_lists" not in plan


def test_complete_areas_are_chosen_in_one_shuffle(spark, tmp_path, monkeypatch):
    target, plans = str(tmp_path / "published"), []
    fresh = merge_feeds(feed_df(spark, two_feeds(20240311, "A") + two_feeds(20240311, "B")))
    daily.publish_merged(fresh, target)
    lacking = spark.createDataFrame([(20240311, "B")], "load_dt int, areaCd string")
    monkeypatch.setattr(lasting, "replace_days_of", lambda _, rows, *args, **kwargs: plans.append(final_plan(rows)))
    with no_broadcast(spark):
        lasting.publish_complete_areas(spark, daily.computed(spark, fresh), lacking, target, str(tmp_path / "held"))
    assert plans[0].count("Exchange ") == 1 and "Join" not in plans[0]


def test_more_rows_get_more_partitions(spark):
    rows = spark.range(2_000_000).select((F.col("id") % 40).cast("int").alias("load_dt"), (F.col("id") % 997).cast("string").alias("areaCd"))
    assert by_area_day(rows).rdd.getNumPartitions() > 2 * by_area_day(rows.limit(1000)).rdd.getNumPartitions()


def test_delivered_lists_are_checked_in_one_narrow_shuffle(spark, sf001):
    plan = final_plan(quality.rank_list_integrity(read_table(spark, sf001, "boxoffice_feed")))
    assert plan.count("Exchange ") == 1 and "Expand" not in plan


def test_rank_volatility_reads_narrow_rows_only(spark, sf001):
    with no_broadcast(spark):
        plan = final_plan(movies.rank_volatility(spark, sf001))
    assert "movieNm" not in plan and "Join" not in plan


def test_changes_are_found_without_moving_whole_rows(spark, sf001):
    rows = read_table(spark, sf001, "published_merged").select(*MERGED_COLUMNS)
    plan = final_plan(changes.classify_changes(rows, rows, MERGED_COLUMNS))
    assert not re.search(r"keys=\[[^\]]*movieNm", plan)


def test_stale_labels_are_found_in_one_shuffle(spark, sf001):
    rows = read_table(spark, sf001, "published_merged")
    with no_broadcast(spark):
        plan = final_plan(changes.stale_label_rows(rows, rows))
    assert plan.count("Exchange ") == 1 and "Join" not in plan


def test_fanout_share_counts_latest_deliveries_without_storing_them(spark, sf001):
    assert "latest_lists" not in final_plan(publishing.refetch_fanout_share(spark, sf001))


def test_latest_values_use_hash_aggregation(spark, sf001):
    feed = read_table(spark, sf001, "boxoffice_feed")
    plan = final_plan(movie_day_values(feed, ["audiCnt", "salesAmt"]))
    assert "SortAggregate" not in plan
    assert "partial_max_by" in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    feed = read_table(spark, sf001, "boxoffice_feed")
    plan = final_plan(analytics.top_per_day(analytics.national(feed), 10))
    assert "WindowGroupLimit" in plan


def test_day_reads_prune_partitions(spark, sf001):
    layout = Layout(tempfile.mkdtemp(prefix="dayroll-plan-"))
    feed = read_table(spark, sf001, "boxoffice_feed")
    daily.run_day(spark, feed, layout, 20240318)
    daily.run_day(spark, feed, layout, 20240319)
    df = read_merged(spark, layout).where(F.col("load_dt") == 20240318)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load_dt" in plan
    stored = {day for version in os.listdir(layout.merged) for day in os.listdir(os.path.join(layout.merged, version))}
    assert stored >= {"load_dt=20240318", "load_dt=20240319"}
    assert {r.load_dt for r in df.select("load_dt").distinct().collect()} == {20240318}
