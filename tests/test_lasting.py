"""Lasting tables, complete areas, anomalies and the completed movie master, on small made-up rows."""

import datetime as dt

import pytest

from dayroll.operators.master import complete_master
from dayroll.operators.merge import merge_feeds
from dayroll.operators.quality import audience_anomalies, refetch_plan
from dayroll.plans import daily, lasting
from dayroll.plans.layout import Layout
from dayroll.spec import AREAS_SCHEMA, FETCH_LOG_SCHEMA, MOVIE_INFO_SCHEMA
from tests.feedmaker import feed_df, row, two_feeds

D1, D2 = 20240311, 20240312


def test_days_are_replaced_and_extended_under_one_root(spark, tmp_path):
    layout = Layout(str(tmp_path / "root"))
    feed = feed_df(spark, two_feeds(D1) + two_feeds(D2, first_id=10, movies=("m1",)))
    first = {tuple(r) for r in lasting.publish_days(spark, feed, layout, [D1]).collect()}
    assert first == {
        ("staged", D1, 4, 400.0), ("merged", D1, 2, 200.0), ("sum_multi", D1, 1, 200.0), ("sum_nation", D1, 1, 200.0),
        ("latest_lists", D1, 4, 400.0), ("facts", D1, 2, 200.0),
    }
    both = {tuple(r) for r in lasting.publish_days(spark, feed, layout, [D2, D1]).collect()}
    assert first < both and len(both) == 12
    with pytest.raises(daily.MissingInputError):
        lasting.publish_days(spark, feed, layout, [20240313])
    assert {tuple(r) for r in lasting.stored_totals(spark, layout).collect()} == both


def test_areas_with_missing_lists_are_held_back(spark, tmp_path):
    target = str(tmp_path / "published")
    daily.publish_merged(merge_feeds(feed_df(spark, two_feeds(D1, "A") + two_feeds(D1, "B") + two_feeds(D1, "C"))), target)
    fresh = merge_feeds(feed_df(spark, two_feeds(D1, "A", salesAmt="7") + two_feeds(D1, "B", salesAmt="7")))
    lacking = spark.createDataFrame([(D1, "B", "Y")], "load_dt int, areaCd string, multiMovieYn string")
    for _ in range(2):
        out = lasting.publish_complete_areas(spark, fresh, lacking, target, str(tmp_path / "held"))
        assert sorted((r.areaCd, r.salesAmt) for r in out.collect()) == [
            ("A", "7"), ("A", "7"), ("B", "100"), ("B", "100"), ("C", "100"), ("C", "100"),
        ]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "held")).collect()] == [(D1, "B", "Y")]


def test_plan_names_why_a_list_is_missing(spark):
    at = dt.datetime(2024, 3, 12)
    def request(i, multi, nation, code, claimed):
        return (i, D1, "A", multi, nation, 10, at, at, 200, code, claimed, 1)
    log = spark.createDataFrame(
        [request(1, "Y", None, "OK", 2), request(2, "N", None, "ERROR", None), request(3, None, "K", "EMPTY", 0)], FETCH_LOG_SCHEMA
    )
    feed = feed_df(spark, [row(1, D1, "A", "m1", multi="Y")])
    plan = refetch_plan(log, feed, spark.createDataFrame([], AREAS_SCHEMA), D1, D1).collect()
    assert {(r.multiMovieYn, r.repNationCd, r.reason, r.attempts) for r in plan} == {
        ("Y", None, "short", 1), ("N", None, "failed", 1), (None, "F", "never_asked", 0),
    }


def test_master_is_completed_but_never_changed(spark):
    seen = dt.datetime(2024, 3, 12, 0, 10)
    known = {"movieCd": "m1 ", "movieNm": "Known", "repNationCd": "F", "updated_at": seen}
    info = spark.createDataFrame([tuple(known.get(f.name) for f in MOVIE_INFO_SCHEMA)], MOVIE_INFO_SCHEMA)
    feed = feed_df(spark, two_feeds(D1, openDt="2024-03-01") + [
        row(9, D1, "A", " m2", multi="y", fetched=dt.datetime(2024, 4, 1), openDt="2024-02-30", movieNm=" "),
        row(9, D1, "A", "", multi="Y"), row(9, D1, "A", None, multi="Y"),
    ])
    rows = {r.movieCd: r for r in complete_master(info, feed).collect()}
    assert set(rows) == {"m1 ", "m2"}
    assert rows["m1 "][1] == "Known" and rows["m1 "].repNationCd == "F" and rows["m1 "].multiMovieYn == "N"
    new = rows["m2"]
    assert (new.movieNm, new.openDt, new.multiMovieYn, new.repNationCd) == ("Film", dt.date(2024, 3, 1), "N", "K")
    assert new.updated_at == dt.datetime(2024, 4, 1) and new.genres is None


def test_faulty_area_days_stand_out(spark):
    # Audience grows with the area, doubles on every fifth day and varies a little; two days are faulty.
    rows = {(20240300 + d, f"A{a}"): 100.0 * a * (1 + (d % 5 == 0)) * (1 + (d * a % 7) / 50) for d in range(1, 21) for a in range(1, 11)}
    rows[20240307, "A3"] *= 10
    rows[20240312, "A8"] /= 10
    df = spark.createDataFrame([(*k, v) for k, v in rows.items()], "load_dt int, areaCd string, audience double")
    found = {(r.load_dt, r.areaCd): r.departure > 0 for r in audience_anomalies(df).collect()}
    assert found == {(20240307, "A3"): True, (20240312, "A8"): False}
