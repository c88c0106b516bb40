"""Small made-up feed tables for storage and streaming tests."""

from __future__ import annotations

import datetime as dt

from dayroll.spec import FEED_SCHEMA

_MEASURE_DEFAULTS = dict(
    rank="1", rankInten="0", rankOldAndNew="OLD", movieNm="Film", openDt="2024-03-01",
    salesAmt="100", salesShare="10.0", salesInten="0", salesChange="0.0", salesAcc="1000",
    audiCnt="10", audiInten="0", audiChange="0.0", audiAcc="100", scrnCnt="1", showCnt="2",
)


def row(request_id, load_dt, area, movie, multi=None, nation=None, rnum="1", fetched=None, **values):
    """One made-up feed row; ``fetched`` defaults to 00:10 UTC the day after ``load_dt``."""
    if fetched is None:
        day = dt.datetime.strptime(str(load_dt), "%Y%m%d")
        fetched = day + dt.timedelta(days=1, minutes=10)
    v = {**_MEASURE_DEFAULTS, **values}
    cols = [f.name for f in FEED_SCHEMA.fields]
    data = dict(request_id=request_id, load_dt=load_dt, areaCd=area, fetched_at=fetched, rnum=rnum,
                movieCd=movie, multiMovieYn=multi, repNationCd=nation, **v)
    return tuple(data[c] for c in cols)


def feed_df(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def two_feeds(day, area="A", movies=("m1", "m2"), first_id=1, multi="N", nation="K", **values):
    """Both label feeds of one area-day: one request per label, one row per movie."""
    out = []
    for i, m in enumerate(movies):
        out.append(row(first_id, day, area, m, multi=multi, rnum=str(i + 1), **values))
        out.append(row(first_id + 1, day, area, m, nation=nation, rnum=str(i + 1), **values))
    return out
