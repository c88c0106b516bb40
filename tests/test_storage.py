"""Publishing scenarios: reruns, neighbouring days, stale labels, missing input, appends, catch-up."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dayroll.operators.merge import merge_feeds
from dayroll.plans import daily
from dayroll.plans.layout import Layout, read_merged, read_staged, read_summary
from dayroll.sources.versions import day_versions, publication_numbers, take_back, write_version
from tests.feedmaker import feed_df, row, two_feeds

D1, D2, D3, D4, D5 = 20240311, 20240312, 20240313, 20240314, 20240315


def fresh() -> Layout:
    return Layout(tempfile.mkdtemp(prefix="dayroll-store-"))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def snapshot(spark, layout):
    return (
        rows_of(read_staged(spark, layout)),
        rows_of(read_merged(spark, layout)),
        rows_of(read_summary(spark, layout, "multiMovieYn")),
        rows_of(read_summary(spark, layout, "repNationCd")),
    )


def test_rerun_stores_the_same(spark):
    feed = feed_df(spark, two_feeds(D1) + two_feeds(D2, first_id=10))
    layout = fresh()
    daily.run_day(spark, feed, layout, D1)
    once = snapshot(spark, layout)
    daily.run_day(spark, feed, layout, D1)
    assert snapshot(spark, layout) == once
    assert len(once[1]) == 2


def test_neighbouring_day_untouched_and_stale_label_removed(spark):
    layout = fresh()
    first = feed_df(spark, two_feeds(D1, multi="Y", nation="K") + two_feeds(D2, first_id=10))
    daily.run_day(spark, first, layout, D1)
    daily.run_day(spark, first, layout, D2)
    d2_before = rows_of(read_merged(spark, layout).where(F.col("load_dt") == D2))
    relabelled = feed_df(spark, two_feeds(D1, multi="N", nation="K") + two_feeds(D2, first_id=10))
    daily.run_day(spark, relabelled, layout, D1)
    d1 = read_merged(spark, layout).where(F.col("load_dt") == D1).collect()
    assert {(r.multiMovieYn, r.repNationCd) for r in d1} == {("N", "K")}
    assert rows_of(read_merged(spark, layout).where(F.col("load_dt") == D2)) == d2_before
    (version,) = day_versions(spark, layout.merged)[D1]
    assert os.listdir(os.path.join(layout.merged, f"version={version}", f"load_dt={D1}")) == ["multiMovieYn=N"]


def test_missing_or_invalid_day_writes_nothing(spark):
    layout = fresh()
    feed = feed_df(spark, two_feeds(D1))
    daily.run_day(spark, feed, layout, D1)
    before = snapshot(spark, layout)
    with pytest.raises(daily.MissingInputError):
        daily.run_day(spark, feed, layout, D2)
    with pytest.raises(ValueError):
        daily.run_day(spark, feed, layout, 20240230)
    with pytest.raises(daily.MissingInputError):
        daily.stage_day(spark, feed, layout, D3)
    assert snapshot(spark, layout) == before
    assert not os.path.exists(os.path.join(layout.staged, f"load_dt={D2}"))


def test_backfill_equals_single_day_runs(spark):
    rows = []
    for i, d in enumerate((D1, D2, D3)):
        rows += two_feeds(d, first_id=10 * i, salesAmt=str(100 * (i + 1)))
    rows.append(row(99, D2, "B", "m9", multi="Y"))
    feed = feed_df(spark, rows)
    one_go = fresh()
    daily.backfill(spark, feed, one_go, D1, D3)
    per_day = fresh()
    for d in (D1, D2, D3):
        daily.run_day(spark, feed, per_day, d)
    assert snapshot(spark, one_go)[1:] == snapshot(spark, per_day)[1:]
    assert rows_of(read_staged(spark, one_go)) == rows_of(read_staged(spark, per_day))
    first = snapshot(spark, one_go)
    daily.backfill(spark, feed, one_go, D1, D3)
    assert snapshot(spark, one_go) == first
    with pytest.raises(daily.MissingInputError):
        daily.backfill(spark, feed, fresh(), D1, D4)


def test_emptied_day_reads_empty_with_schema(spark):
    layout = fresh()
    feed = feed_df(spark, two_feeds(D1) + two_feeds(D2, first_id=10))
    daily.backfill(spark, feed, layout, D1, D2)
    both_labels = feed_df(spark, [row(50, D1, "A", "m1", multi="N", nation="K")] + two_feeds(D2, first_id=10))
    daily.backfill(spark, both_labels, layout, D1, D2)  # D1 merges to nothing: its only row has both labels
    assert read_merged(spark, layout).where(F.col("load_dt") == D1).count() == 0
    assert read_summary(spark, layout, "repNationCd").where(F.col("load_dt") == D1).count() == 0
    assert read_merged(spark, layout).where(F.col("load_dt") == D2).count() == 2


def test_append_twice_duplicates(spark):
    target = tempfile.mkdtemp(prefix="dayroll-append-")
    feed = feed_df(spark, two_feeds(D1))
    out = daily.append_day(spark, feed, target, D1, runs=2)
    assert out.count() == 4
    assert out.distinct().count() == 2


def test_replace_days_idempotent_and_exact(spark):
    target = tempfile.mkdtemp(prefix="dayroll-replace-")
    old = feed_df(spark, two_feeds(D1, multi="Y") + two_feeds(D2, first_id=10))
    daily.publish_merged(merge_feeds(old), target)
    new = feed_df(spark, two_feeds(D1, multi="N", movies=("m1",)) + two_feeds(D2, first_id=10, salesAmt="7"))
    once = rows_of(daily.replace_merged_days(spark, new, target, [D1]))
    twice = rows_of(daily.replace_merged_days(spark, new, target, [D1]))
    assert once == twice
    d1 = [r for r in once if r[0] == D1]
    assert len(d1) == 1 and d1[0][-2] == "N"
    assert all(r[9] == "100" for r in once if r[0] == D2)  # D2 kept its old numbers
    with pytest.raises(daily.MissingInputError):
        daily.replace_merged_days(spark, new, target, [D3])


def test_catch_up_gap(spark):
    root = tempfile.mkdtemp(prefix="dayroll-catchup-")
    target = os.path.join(root, "published")
    areas = spark.createDataFrame([("A",)], "areaCd string")
    rows = two_feeds(D1) + two_feeds(D2, first_id=10) + two_feeds(D3, first_id=20) + two_feeds(D5, first_id=40)
    feed = feed_df(spark, rows)
    daily.publish_merged(merge_feeds(feed.where(F.col("load_dt") <= D2)), target)
    status = {r.load_dt: r.status for r in daily.catch_up(spark, feed, areas, target, os.path.join(root, "s1"), D1, D5).collect()}
    assert status == {D1: "done", D2: "done", D3: "processed", D4: "missing", D5: "blocked"}
    again = {r.load_dt: r.status for r in daily.catch_up(spark, feed, areas, target, os.path.join(root, "s2"), D1, D5).collect()}
    assert again == {D1: "done", D2: "done", D3: "done", D4: "missing", D5: "blocked"}


def test_upsert_rerun_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="dayroll-upsert-")
    target = os.path.join(root, "published")
    old = feed_df(spark, two_feeds(D1, movies=("m1", "m2")) + [row(9, D1, "A", None, multi="N", rnum="3")])
    daily.publish_merged(merge_feeds(old), target)
    source = merge_feeds(feed_df(spark, two_feeds(D1, movies=("m2", "m3"), first_id=20, salesAmt="5")))
    first = rows_of(daily.upsert_by_key(spark, source, target))
    second = rows_of(daily.upsert_by_key(spark, source, target))
    assert first == second
    by_movie = {r[2]: r[9] for r in first}
    assert by_movie == {"m1": "100", "m2": "5", "m3": "5", None: "100"}


def test_staging_by_labels_lets_each_feed_skip_files(spark):
    from dayroll.operators.merge import left_feed
    from dayroll.plans.layout import LABELS

    feed = feed_df(spark, two_feeds(D1) + two_feeds(D2, first_id=10) + [row(40, D1, "B", "m3")])
    by_labels, flat = fresh(), fresh()
    merged_by_labels = rows_of(daily.run_day(spark, feed, by_labels, D1, stage_by=LABELS))
    assert merged_by_labels == rows_of(daily.run_day(spark, feed, flat, D1))
    assert os.path.exists(os.path.join(by_labels.staged, f"load_dt={D1}", "multiMovieYn=N"))
    left = left_feed(read_staged(spark, by_labels).where(F.col("load_dt") == D1))
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "isnull(" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert left.count() == 3  # two N rows and the row without labels


def test_a_reload_that_fails_changes_nothing(spark, tmp_path, monkeypatch):
    layout = Layout(str(tmp_path / "out"))
    feed = feed_df(spark, two_feeds(20240304))
    daily.run_day(spark, feed, layout, 20240304)
    broken = lambda rows, spec=None: merge_feeds(rows).withColumn("movieNm", F.raise_error(F.lit("broken merge")).cast("string"))
    monkeypatch.setattr(daily, "merge_feeds", broken)
    for reload in (
        lambda: daily.run_day(spark, feed, layout, 20240304),
        lambda: daily.backfill(spark, feed, layout, 20240304, 20240304),
        lambda: daily.replace_merged_days(spark, feed, layout.merged, [20240304]),
    ):
        with pytest.raises(Exception, match="broken merge"):
            reload()
        assert read_merged(spark, layout).count() == 2
        assert all(read_summary(spark, layout, dim).count() == 1 for dim in ("multiMovieYn", "repNationCd"))


def test_labels_are_stored_exactly(spark, tmp_path):
    # Made-up labels: empty, absent, lower case and padded.
    labels = ("", None, "n", " N")
    layout = Layout(str(tmp_path / "out"))
    rows = [row(i, D1, "A", f"m{i}", multi=label, salesAmt=str(10**i)) for i, label in enumerate(labels)]
    feed = feed_df(spark, rows)
    once = rows_of(daily.run_day(spark, feed, layout, D1))
    # The row without labels is on both sides and pairs with itself.
    assert {(r[2], r[20], r[21]) for r in once} == {(f"m{i}", label, None) for i, label in enumerate(labels)}
    by_label = {r.multiMovieYn: r.sum_salesAmt for r in read_summary(spark, layout, "multiMovieYn").collect()}
    assert by_label == {"": 1.0, None: 10.0, "n": 100.0, " N": 1000.0}
    assert rows_of(daily.replace_merged_days(spark, feed, layout.merged, [D1])) == once
    assert len(daily.append_day(spark, feed, layout.merged, D1).where("multiMovieYn = ''").collect()) == 2


def test_all_days_and_tables_change_at_once_or_not_at_all(spark, tmp_path, monkeypatch):
    """Readers keep the old rows while new ones are written, and when a run fails at any step."""
    layout = Layout(str(tmp_path / "out"))
    days = [D1, D2, D3]
    old = feed_df(spark, [r for i, d in enumerate(days) for r in two_feeds(d, first_id=10 * i)])
    new = feed_df(spark, [r for i, d in enumerate(days) for r in two_feeds(d, first_id=10 * i, salesAmt="7", nation="F")])
    daily.backfill(spark, old, layout, D1, D3)
    before, written, publish = snapshot(spark, layout)[1:], [], daily.publish
    for failing in (1, 2, 3, 4):
        def write(rows, table, *args, **kwargs):
            written.append(table)
            if len(written) == failing:
                raise RuntimeError("disk is gone")
            return write_version(rows, table, *args, **kwargs)

        def last_step(*args, **kwargs):
            assert snapshot(spark, layout)[1:] == before  # all is written, nothing shows
            if failing == 4:
                raise RuntimeError("disk is gone")
            publish(*args, **kwargs)

        written.clear()
        monkeypatch.setattr(daily, "write_version", write)
        monkeypatch.setattr(daily, "publish", last_step)
        with pytest.raises(RuntimeError, match="disk is gone"):
            daily.backfill(spark, new, layout, D1, D3)
        assert snapshot(spark, layout)[1:] == before
    monkeypatch.undo()
    daily.backfill(spark, new, layout, D1, D3)
    after = snapshot(spark, layout)[1:]
    assert {r[9] for r in after[0]} == {"7"} and len(after[0]) == len(before[0])

    last = publication_numbers(spark, layout.merged)[-1]
    for _ in range(2):
        take_back(spark, layout.merged, last, [D2])
        mixed = snapshot(spark, layout)[1:]
        for now, was, table in zip(after, before, mixed):
            assert table == sorted([r for r in now if r[0] != D2] + [r for r in was if r[0] == D2], key=repr)


def test_plain_days_stay_until_they_are_replaced_and_come_back(spark, tmp_path):
    target = str(tmp_path / "published")
    feed = feed_df(spark, two_feeds(D1) + two_feeds(D2, first_id=10))
    daily.publish_merged(merge_feeds(feed), target)
    plain = rows_of(daily.read_merged_table(spark, target))
    daily.append_day(spark, feed, target, D1)
    assert len(rows_of(daily.read_merged_table(spark, target))) == len(plain) + 2
    daily.replace_merged_days(spark, feed_df(spark, two_feeds(D1, salesAmt="7")), target, [D1])
    assert sorted(r[9] for r in rows_of(daily.read_merged_table(spark, target))) == ["100", "100", "7", "7"]
    first = publication_numbers(spark, target)[0]
    take_back(spark, target, first, [D1])
    assert rows_of(daily.read_merged_table(spark, target)) == plain


def test_a_filter_on_a_label_reads_its_directories_only(spark, tmp_path):
    layout = Layout(str(tmp_path / "out"))
    labels = ("Y", "", None, "\x01")
    feed = feed_df(spark, [row(i, D1, "A", f"m{i}", multi=label) for i, label in enumerate(labels)])
    daily.run_day(spark, feed, layout, D1)
    for label in ("Y", "", "\x01"):
        found = read_merged(spark, layout).where(F.col("multiMovieYn") == label)
        assert [r.multiMovieYn for r in found.collect()] == [label]
    plan = read_merged(spark, layout).where("multiMovieYn = 'Y'")._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "multiMovieYn" in filters


def test_rows_partitioned_by_day_are_written_as_they_lie(spark):
    table = f"{fresh().root}/rows"
    version = write_version(feed_df(spark, two_feeds(D1)).repartition(4, "movieCd", "multiMovieYn"), table, by_day=True)
    as_they_lie = len(spark.read.parquet(f"{table}/version={version}").inputFiles())
    version = write_version(feed_df(spark, two_feeds(D1)).repartition(4, "movieCd", "multiMovieYn"), table)
    assert as_they_lie > len(spark.read.parquet(f"{table}/version={version}").inputFiles()) == 1


def test_upsert_computes_its_source_once(spark):
    target, computed = fresh().merged, spark.sparkContext.accumulator(0)
    daily.publish_merged(merge_feeds(feed_df(spark, two_feeds(D1))), target)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    source = merge_feeds(feed_df(spark, two_feeds(D1, first_id=20)))
    daily.upsert_by_key(spark, source.mapInArrow(counted, source.schema), target)
    assert computed.value == 2
