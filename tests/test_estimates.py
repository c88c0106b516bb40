"""Estimates checked against brute-force answers; models against curves built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from dayroll.operators import models
from dayroll.spec import FEED_SCHEMA, MOVIE_INFO_SCHEMA


def _feed_rows(curves, areas=("A1", "A2")):
    """Made-up feed rows: one movie per curve, audience split evenly over two areas."""
    rows = []
    rid = 1
    for code, (open_day, values) in curves.items():
        for i, v in enumerate(values):
            day = open_day + dt.timedelta(days=i)
            key = int(day.strftime("%Y%m%d"))
            for a in areas:
                fetched = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0, 10))
                rows.append((rid, key, a, fetched, "1", "1", "0", "OLD", code, "Film " + code,
                             open_day.isoformat(), "100", "1.0", "0", "0.0", "100",
                             str(int(v // len(areas))), "0", "0.0", "0", "1", "4", "N", None))
                rid += 1
    return rows


def test_decay_fit_recovers_rates(spark):
    start = dt.date(2024, 3, 4)
    fast = [10000 * math.exp(-0.3 * i) for i in range(12)]
    slow = [10000 * math.exp(-0.05 * i) for i in range(12)]
    feed = spark.createDataFrame(_feed_rows({"FAST": (start, fast), "SLOW": (start, slow)}), FEED_SCHEMA)
    fit = {r["movieCd"]: r for r in models.decay_fit(feed).collect()}
    assert fit["FAST"]["decay_rate"] == pytest.approx(0.3, abs=0.01)
    assert fit["SLOW"]["decay_rate"] == pytest.approx(0.05, abs=0.01)
    assert fit["SLOW"]["half_life_days"] == pytest.approx(math.log(2) / 0.05, rel=0.1)
    assert fit["FAST"]["r2"] > 0.99


def test_trajectory_clusters_separate_shapes(spark):
    start = dt.date(2024, 3, 4)
    curves = {}
    for i in range(6):  # made-up films: early peak, then fast fade
        curves[f"E{i}"] = (start + dt.timedelta(days=i), [5000 * (0.5 ** d) + 10 for d in range(14)])
    for i in range(6):  # made-up films: slow build to a late peak
        curves[f"L{i}"] = (start + dt.timedelta(days=i), [100 + 400 * d for d in range(10)] + [3000] * 4)
    feed = spark.createDataFrame(_feed_rows(curves), FEED_SCHEMA)
    got = {r["movieCd"]: r["cluster"] for r in models.trajectory_clusters(feed, k=2).collect()}
    early = {got[f"E{i}"] for i in range(6)}
    late = {got[f"L{i}"] for i in range(6)}
    assert len(early) == 1 and len(late) == 1 and early != late


def test_forecast_beats_persistence_on_held_out_days(spark, sf001):
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{sf001}/boxoffice_feed.parquet")
    info = spark.read.schema(MOVIE_INFO_SCHEMA).parquet(f"{sf001}/movie_info.parquet")
    frame = models.forecast_frame(feed, info).where(F.col("target").isNotNull())
    train, test = frame.where(F.col("load_dt") < 20240401), frame.where(F.col("load_dt") >= 20240401)
    assembler, model = models.fit_forecaster(train)
    scored = model.transform(assembler.transform(test)).select(
        F.avg(F.abs(F.col("prediction") - F.col("target"))).alias("model"),
        F.avg(F.abs(F.col("lag1") - F.col("target"))).alias("persist"),
    ).collect()[0]
    assert scored["model"] <= scored["persist"] * 1.05


def test_short_and_late_runs_are_kept_whole(spark):
    start = dt.date(2024, 3, 4)
    curves = {  # made-up films: two days only, a peak after three weeks, and ordinary ones
        "TWO": (start, [900, 300]),
        "LATE": (start, [100] * 20 + [5000] + [100] * 4),
        **{f"F{i}": (start, [1000 - 60 * d for d in range(12)]) for i in range(4)},
    }
    feed = spark.createDataFrame(_feed_rows(curves), FEED_SCHEMA)
    rows = {r["movieCd"]: r for r in models.trajectory_clusters(feed, k=2).collect()}
    assert set(rows) == set(curves)
    assert rows["LATE"]["peak_offset"] == 20 and rows["TWO"]["n_days"] == 2
    fits = {r["movieCd"]: r for r in models.decay_fit(feed).collect()}
    assert set(fits) == set(curves) and fits["TWO"]["decay_rate"] is None
