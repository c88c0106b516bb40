"""Models of a film's national audience over its run.

* :func:`decay_fit` fits ``ln(audience) = a - rate · days_since_opening`` per
  movie by ordinary least squares, from five sums per movie — a single
  map-side-combined aggregation, no per-movie Python.
* :func:`next_day_forecast` trains one MLlib linear regression over all
  movies on lagged log audiences, the target day's weekday, the master's
  labels and the film's age, and predicts each movie's next day.
* :func:`trajectory_clusters` clusters movies with MLlib k-means on their
  first weeks of audience, each scaled by its peak.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayroll.functions.dates import key_to_date
from dayroll.operators.analytics import iso_weekday, national
from dayroll.operators.latest import latest_usable, recency, trimmed_code
from dayroll.session import checkpoint_dir


def opening_days(feed: DataFrame) -> DataFrame:
    """Each movie's opening day as the feed reports it: the latest usable ``openDt`` (yyyy-MM-dd)."""
    text = F.trim(F.col("openDt"))
    parsed = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    rows = feed.select(trimmed_code().alias("movieCd"), parsed.alias("open_date"), recency().alias("_order")).where(
        F.col("movieCd").isNotNull()
    )
    return latest_usable(rows, ["movieCd"], {"open_date": F.col("open_date")}, order=F.col("_order"))


def _age(load_dt: Column, open_date: Column) -> Column:
    return F.datediff(key_to_date(load_dt), open_date)


def decay_fit(feed: DataFrame, min_days: int = 3) -> DataFrame:
    """Per movie: log-linear decay of national audience with days since opening.

    Columns: movieCd, open_date, n_days (days used), decay_rate (per day; ln
    units), half_life_days (NULL unless decaying), initial_audience (fitted
    audience on opening day) and r2.  Days before opening and days with no
    positive audience are not used; movies with fewer than ``min_days`` such
    days, or all on one day of age, are listed without a fit (NULL).
    """
    nat = national(feed, "audiCnt").join(opening_days(feed), "movieCd", "left")
    x = _age(F.col("load_dt"), F.col("open_date")).cast("double")
    y = F.log(F.col("value").cast("double"))
    pts = nat.where(F.col("open_date").isNotNull() & (F.col("value") > 0)).select(
        "movieCd", "open_date", x.alias("x"), y.alias("y")
    ).where(F.col("x") >= 0)
    s = pts.groupBy("movieCd", "open_date").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )
    n = F.col("n_days").cast("double")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    slope = F.try_divide(cxy, vx)
    intercept = (F.col("sy") - slope * F.col("sx")) / n
    fits = (F.col("n_days") >= min_days) & (vx > 0)
    fitted = nat.select("movieCd", "open_date").distinct().join(s.drop("open_date"), "movieCd", "left").select(
        "movieCd", "open_date", F.coalesce("n_days", F.lit(0)).alias("n_days"),
        F.when(fits, -slope).alias("decay_rate"),
        F.when(fits, F.exp(intercept)).alias("initial_audience"),
        F.when(fits & (vy > 0), F.try_divide(cxy * cxy, vx * vy)).when(fits, F.lit(1.0)).alias("r2"),
    )
    return fitted.select(
        "movieCd", "open_date", "n_days", "decay_rate",
        F.when(F.col("decay_rate") > 0, F.log(F.lit(2.0)) / F.col("decay_rate")).alias("half_life_days"),
        "initial_audience", "r2",
    )


FORECAST_FEATURES = (
    "lag1", "lag2", "lag3", "age", "is_multi", "is_domestic",
    "dow_1", "dow_2", "dow_3", "dow_4", "dow_5", "dow_6",
)


def forecast_frame(feed: DataFrame, movie_info: DataFrame) -> DataFrame:
    """One row per movie and day with a value: lagged log audiences, labels, age, target weekday.

    ``target`` is the log audience of the next calendar day (NULL when the
    next day has no value), ``next_day`` that day's key.
    """
    nat = national(feed, "audiCnt").select(
        "movieCd", "load_dt", F.log1p(F.col("value").cast("double")).alias("y")
    )
    day_no = F.unix_date(key_to_date(F.col("load_dt")))
    w = Window.partitionBy("movieCd").orderBy(day_no)
    prior = nat.select(
        "movieCd", "load_dt", "y", day_no.alias("day_no"),
        F.lag("y", 1).over(w).alias("_p1"), F.lag(day_no, 1).over(w).alias("_d1"),
        F.lag("y", 2).over(w).alias("_p2"), F.lag(day_no, 2).over(w).alias("_d2"),
        F.lead("y", 1).over(w).alias("_n1"), F.lead(day_no, 1).over(w).alias("_dn"),
    )
    # Lags count only consecutive calendar days; a missing day counts as no audience.
    lag1 = F.col("y")
    lag2 = F.when(F.col("_d1") == F.col("day_no") - 1, F.col("_p1")).otherwise(F.lit(0.0))
    lag3 = (
        F.when(F.col("_d1") == F.col("day_no") - 2, F.col("_p1"))
        .when(F.col("_d2") == F.col("day_no") - 2, F.col("_p2"))
        .otherwise(F.lit(0.0))
    )
    target = F.when(F.col("_dn") == F.col("day_no") + 1, F.col("_n1"))
    next_key = F.date_format(F.date_add(key_to_date(F.col("load_dt")), 1), "yyyyMMdd").cast("int")
    master = movie_info.select(
        trimmed_code().alias("movieCd"),
        (F.col("multiMovieYn") == "Y").cast("double").alias("is_multi"),
        (F.col("repNationCd") == "K").cast("double").alias("is_domestic"),
    )
    opened = opening_days(feed)
    base = prior.select(
        "movieCd", "load_dt", next_key.alias("next_day"),
        lag1.alias("lag1"), lag2.alias("lag2"), lag3.alias("lag3"), target.alias("target"),
    )
    frame = base.join(master, "movieCd", "left").join(opened, "movieCd", "left")
    dow = iso_weekday(F.col("next_day"))
    return frame.select(
        "movieCd", "load_dt", "next_day", "lag1", "lag2", "lag3", "target",
        F.coalesce(_age(F.col("next_day"), F.col("open_date")).cast("double"), F.lit(0.0)).alias("age"),
        F.coalesce(F.col("is_multi"), F.lit(0.0)).alias("is_multi"),
        F.coalesce(F.col("is_domestic"), F.lit(0.0)).alias("is_domestic"),
        *[(dow == i).cast("double").alias(f"dow_{i}") for i in range(1, 7)],
    )


def fit_forecaster(frame: DataFrame, reg: float = 0.01):
    """Train the next-day model on rows that have a next-day target.

    The normal-equation solver needs one distributed pass to sum the
    feature cross-products, however many movies and days there are.
    """
    assembler = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features")
    train = assembler.transform(frame.where(F.col("target").isNotNull()))
    model = LinearRegression(featuresCol="features", labelCol="target", regParam=reg, solver="normal")
    return assembler, model.fit(train)


_FORECAST_SCHEMA = "movieCd string, last_day int, forecast_day int, forecast_audience double"
_CLUSTER_SCHEMA = "movieCd string, cluster int, n_days bigint, peak_offset int"


def next_day_forecast(feed: DataFrame, movie_info: DataFrame) -> DataFrame:
    """Each movie's predicted national audience on the day after its last day with a value."""
    frame = forecast_frame(feed, movie_info)
    if frame.where(F.col("target").isNotNull()).isEmpty():
        return frame.sparkSession.createDataFrame([], _FORECAST_SCHEMA)
    assembler, model = fit_forecaster(frame)
    last = Window.partitionBy("movieCd")
    latest = frame.withColumn("_last", F.max("load_dt").over(last)).where(F.col("load_dt") == F.col("_last"))
    scored = model.transform(assembler.transform(latest))
    return scored.select(
        "movieCd",
        F.col("load_dt").alias("last_day"),
        F.col("next_day").alias("forecast_day"),
        F.greatest(F.expm1(F.col("prediction")), F.lit(0.0)).alias("forecast_audience"),
    )


def trajectory_clusters(feed: DataFrame, k: int = 4, points: int = 14, seed: int = 7) -> DataFrame:
    """Clusters of all movies by the shape of their whole run of national audience.

    A run goes from a movie's first day with a value to its last.  Each curve
    is stretched or averaged onto ``points`` positions and divided by its
    peak, days without a value count 0, and k-means groups the curves.
    Columns: movieCd, cluster, n_days, peak_offset (day of the peak, from 0).
    """
    nat = national(feed, "audiCnt")
    day_no = F.unix_date(key_to_date(F.col("load_dt")))
    w = Window.partitionBy("movieCd")
    pts = nat.select(
        "movieCd", F.col("value").cast("double").alias("v"),
        (day_no - F.min(day_no).over(w)).alias("offset"),
        (F.max(day_no).over(w) - F.min(day_no).over(w) + 1).alias("run"),
        F.max(F.col("value").cast("double")).over(w).alias("_peak"),
    )
    # a day of a short run fills several positions; several days of a long one share a position
    start = F.col("offset") * points / F.col("run")
    end = (F.col("offset") + 1) * points / F.col("run")
    positions = F.when(F.col("run") <= points, F.sequence(F.ceil(start).cast("int"), (F.ceil(end) - 1).cast("int"))).otherwise(
        F.array(F.floor(start).cast("int"))
    )
    share = F.coalesce(F.try_divide("v", "_peak"), F.lit(0.0)) / F.greatest(F.lit(1.0), F.col("run") / points)
    curves = (
        pts.select("movieCd", share.alias("share"), F.explode(positions).alias("position"))
        .groupBy("movieCd")
        .pivot("position", list(range(points)))
        .agg(F.sum("share"))
        .na.fill(0.0)
    )
    counts = pts.groupBy("movieCd").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.max_by("offset", "v").alias("peak_offset"),
    )
    data = curves.join(counts, "movieCd")
    cols = [str(i) for i in range(points)]
    # k-means passes over its input once per iteration: materialise the small
    # per-movie vectors in the shared checkpoint folder instead of re-reading the feed.
    checkpoint_dir(feed.sparkSession)
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(data).checkpoint(eager=True)
    if vec.isEmpty():
        return feed.sparkSession.createDataFrame([], _CLUSTER_SCHEMA)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    return model.transform(vec).select("movieCd", F.col("cluster").cast("int"), "n_days", "peak_offset")
