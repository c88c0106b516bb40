"""Repaired merges, corrected labels and recovered days, on small made-up rows."""

import datetime as dt

from dayroll.operators.merge import merge_feeds
from dayroll.operators.totals import known_by_arrival, unlisted_days
from dayroll.plans import daily, repaired
from dayroll.plans.layout import Layout, read_merged, read_summary
from dayroll.sources.versions import publication_numbers
from dayroll.spec import MOVIE_INFO_SCHEMA
from tests.feedmaker import feed_df, row, two_feeds

D1, D2, D3 = 20240311, 20240312, 20240313


def at(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


def test_repaired_films_have_one_row_and_none_is_lost(spark, tmp_path):
    aside = [row(5, D1, "A", None, multi="Y", movieNm="Twin"), row(6, D2, "B", " ", multi="Y", movieNm=None)]
    rows = [
        row(1, D1, "A", "m1 ", multi=" n", fetched=at(12), salesAmt=None, movieNm="One"),
        row(2, D1, "A", "m1", nation="k", fetched=at(14), salesAmt="7", movieNm="Renamed"),
        row(3, D1, "A", "", nation="x", fetched=at(15), salesAmt="9", showCnt="", movieNm=" One "),
        row(4, D2, "A", "m2", multi="Y", movieNm="Twin"), row(4, D2, "A", "m3", multi="Y", rnum="2", movieNm="Twin"),
    ]
    layout = Layout(str(tmp_path / "root"))
    for _ in range(2):
        stored = repaired.publish_repaired(spark, feed_df(spark, rows + rows + aside), layout).collect()
        assert sorted((r.load_dt, r.movieCd) for r in stored) == [(D1, "m1"), (D2, "m2"), (D2, "m3")]
        one = next(r for r in stored if r.movieCd == "m1")
        assert (one.salesAmt, one.movieNm, one.multiMovieYn, one.repNationCd, one.showCnt) == ("7", "One", "N", "K", "2")
        assert sorted(map(tuple, repaired.read_set_aside(spark, layout).collect())) == sorted(
            map(tuple, feed_df(spark, aside).select(*repaired.read_set_aside(spark, layout).columns).collect())
        )
    repaired.publish_repaired(spark, feed_df(spark, rows), layout)
    assert repaired.read_set_aside(spark, layout).count() == 0


def test_relabelling_moves_rows_and_renews_summaries_of_changed_days_only(spark, tmp_path):
    layout = Layout(str(tmp_path / "root"))
    feed = feed_df(spark, two_feeds(D1, movies=("m1", "m2")) + two_feeds(D2, first_id=5, movies=("m2",)))
    daily.publish_with_summaries(spark, merge_feeds(feed), layout, [D1, D2])
    films = [("m1", "Y", "F", at(1)), (" m1", "Y", None, at(2)), ("m2", None, None, at(1))]
    info = spark.createDataFrame([
        tuple(dict(movieCd=c, movieNm="Film", multiMovieYn=m, repNationCd=n, updated_at=u).get(f.name) for f in MOVIE_INFO_SCHEMA)
        for c, m, n, u in films
    ], MOVIE_INFO_SCHEMA)
    stored = repaired.relabel_published(spark, info, layout)
    assert sorted((r.load_dt, r.movieCd, r.multiMovieYn, r.repNationCd) for r in stored.collect()) == [
        (D1, "m1", "Y", "K"), (D1, "m2", "N", "K"), (D2, "m2", "N", "K"),
    ]
    sums = read_summary(spark, layout, "multiMovieYn").collect()
    assert sorted((r.load_dt, r.multiMovieYn, r.sum_salesAmt) for r in sums) == [(D1, "N", 100.0), (D1, "Y", 100.0), (D2, "N", 100.0)]
    files = {f for f in read_merged(spark, layout).inputFiles() if f"load_dt={D2}" in f}
    published = publication_numbers(spark, layout.merged)
    repaired.relabel_published(spark, info, layout)
    assert publication_numbers(spark, layout.merged) == published
    assert files == {f for f in read_merged(spark, layout).inputFiles() if f"load_dt={D2}" in f}


def test_running_totals_tell_what_unlisted_days_sold(spark):
    rows = [
        row(1, 20240228, "A", "m1", salesAmt="10", salesAcc="10", audiCnt="1", audiAcc="N/A"),
        row(2, 20240302, "A", "m1 ", salesAmt="5", salesAcc="40", audiCnt="1", audiAcc="9"),
        row(3, 20240303, "A", "m1", salesAmt="5", salesAcc="45", audiCnt="1", audiAcc="-"),
        row(4, 20240305, "A", "m1", salesAmt="5", salesAcc="50", audiCnt="2", audiAcc="11"),
        row(4, 20240305, "B", "m1"), row(4, 20240309, "A", None),
    ]
    assert sorted(map(tuple, unlisted_days(feed_df(spark, rows)).collect())) == [
        ("audience", "A", "m1", 20240303, 20240304, 2, 0.0),
        ("sales", "A", "m1", 20240229, 20240301, 2, 25.0),
        ("sales", "A", "m1", 20240304, 20240304, 1, 0.0),
    ]


def test_arrivals_add_and_correct_sales(spark):
    rows = [
        row(1, D1, "A", "m1", fetched=at(12), salesAmt="100"), row(2, D1, "A", "m1", fetched=at(12, 9), salesAmt="110"),
        row(3, D1, "A", "m1", fetched=at(13), salesAmt="N/A"),
        row(4, D1, "A", "m1", fetched=at(15), salesAmt="90"), row(4, D1, "B", "m1", fetched=at(15), salesAmt="20"),
        row(5, D2, "A", None, fetched=at(13), salesAmt="5"),
    ]
    got = sorted(tuple(r) for r in known_by_arrival(feed_df(spark, rows + rows)).collect())
    assert got == [
        (D1, dt.date(2024, 3, 12), 1, 110.0, 110.0, 0.0, 1.0), (D1, dt.date(2024, 3, 13), 2, 110.0, 0.0, 0.0, 1.0),
        (D1, dt.date(2024, 3, 15), 4, 110.0, 20.0, -20.0, 1.0), (D2, dt.date(2024, 3, 13), 1, 0.0, 0.0, 0.0, None),
    ]
