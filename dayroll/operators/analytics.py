"""Reports built on movie-day values.

A *movie-day value* is, for one (load_dt, areaCd, trimmed movieCd), the
latest usable parsed value of a measure (see
:func:`dayroll.operators.latest.movie_day_values`).  National figures sum
those over areas.  Every report first reduces the feed to movie-day rows
with one map-side-combining aggregation, so later windows and joins work
on rows per movie and day, never on raw feed rows; a movie that holds a
large share of the feed is only ~days × areas rows at that point.

Sums are exact (decimal) and cast to double once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayroll.functions.dates import key_to_date
from dayroll.functions.parsing import SUM_TYPE, VALUE_TYPE, parse_number
from dayroll.operators.latest import movie_day_values, trimmed_code


def _dbl(c: Column) -> Column:
    return c.cast("double")


def national(feed: DataFrame, measure: str = "audiCnt") -> DataFrame:
    """(movieCd, load_dt, value): a measure's movie-day values summed over areas, days with a value only."""
    days = movie_day_values(feed, [measure], dtype=SUM_TYPE)
    return (
        days.where(F.col(measure).isNotNull())
        .groupBy("movieCd", "load_dt")
        .agg(F.sum(measure).alias("value"))
    )


def running_total(nat: DataFrame) -> DataFrame:
    """Each movie's national value per day with its running total up to that day."""
    w = Window.partitionBy("movieCd").orderBy("load_dt").rowsBetween(Window.unboundedPreceding, 0)
    return nat.select(
        "movieCd", "load_dt", _dbl(F.col("value")).alias("audience"),
        _dbl(F.sum("value").over(w)).alias("running_audience"),
    )


def trailing_total(nat: DataFrame, days: int = 7) -> DataFrame:
    """Each movie's national value per day with its total over that day and the ``days - 1`` before."""
    day_no = F.unix_date(key_to_date("load_dt"))
    w = Window.partitionBy("movieCd").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return nat.select(
        "movieCd", "load_dt", _dbl(F.col("value")).alias("audience"),
        _dbl(F.sum("value").over(w)).alias("audience_7d"),
    )


def peak_day(nat: DataFrame) -> DataFrame:
    """Each movie's day of largest national value (earliest on ties), that value, and its total."""
    best = F.max(F.struct(F.col("value"), (-F.col("load_dt")).alias("neg_day")))
    return nat.groupBy("movieCd").agg(
        best.alias("_best"), F.sum("value").alias("_total")
    ).select(
        "movieCd",
        (-F.col("_best.neg_day")).cast("int").alias("peak_day"),
        _dbl(F.col("_best.value")).alias("peak_audience"),
        _dbl(F.col("_total")).alias("total_audience"),
    )


def top_per_day(nat: DataFrame, k: int = 10) -> DataFrame:
    """Per day the ``k`` movies with the largest national value, ties by movie code.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per day in each
    task before the shuffle (window group limit).
    """
    w = Window.partitionBy("load_dt").orderBy(F.col("value").desc(), F.col("movieCd").asc())
    ranked = nat.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "load_dt", F.col("rank").cast("int"), "movieCd", _dbl(F.col("value")).alias("audience")
    )


def week_start(day_key: Column) -> Column:
    """The Monday on or before a yyyyMMdd day, as a date."""
    d = key_to_date(day_key)
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def iso_weekday(day_key: Column) -> Column:
    """ISO weekday of a yyyyMMdd day: 1 Monday .. 7 Sunday."""
    return (((F.dayofweek(key_to_date(day_key)) + 5) % 7) + 1).cast("int")


def weekly_by_movie(feed: DataFrame, measure: str = "salesAmt") -> DataFrame:
    """Per calendar week and movie: summed movie-day values, days and areas with a value."""
    days = movie_day_values(feed, [measure], dtype=SUM_TYPE)
    has = F.col(measure).isNotNull()
    return days.groupBy(week_start(F.col("load_dt")).alias("week_start"), "movieCd").agg(
        _dbl(F.sum(measure)).alias("sales"),
        F.countDistinct(F.when(has, F.col("load_dt"))).alias("days"),
        F.countDistinct(F.when(has, F.col("areaCd"))).alias("areas"),
    )


def weekday_profile(feed: DataFrame) -> DataFrame:
    """Per ISO weekday: number of days and mean national day total of audience."""
    days = movie_day_values(feed, ["audiCnt"], dtype=SUM_TYPE)
    totals = days.groupBy("load_dt").agg(F.sum("audiCnt").alias("total"))
    return totals.groupBy(iso_weekday(F.col("load_dt")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"),
        _dbl(F.avg("total")).alias("avg_audience"),
    )


def concentration(feed: DataFrame, measure: str = "salesAmt") -> DataFrame:
    """Per day and area with a positive total: movies with a value, leading share and HHI."""
    days = movie_day_values(feed, [measure], dtype=SUM_TYPE).where(F.col(measure).isNotNull())
    v = F.col(measure)
    agg = days.groupBy("load_dt", "areaCd").agg(
        F.sum(v).alias("_total"),
        F.max(v).alias("_top"),
        F.sum(_dbl(v) * _dbl(v)).alias("_sq"),
        F.countDistinct("movieCd").alias("n_movies"),
    )
    total = _dbl(F.col("_total"))
    return agg.where(F.col("_total") > 0).select(
        "load_dt", "areaCd", "n_movies",
        (_dbl(F.col("_top")) / total).alias("top_share"),
        (F.col("_sq") / (total * total)).alias("hhi"),
    )


def per_show(feed: DataFrame) -> DataFrame:
    """Per movie: audience and showings summed over movie-days, and audience per showing.

    Audience and showings of a movie-day come together from the latest row
    where both parse and showings are positive.
    """
    shows_positive = F.col("showCnt") > 0
    days = movie_day_values(feed, ["audiCnt", "showCnt"], together=shows_positive, dtype=SUM_TYPE)
    agg = days.groupBy("movieCd").agg(
        _dbl(F.sum("audiCnt")).alias("audience"), _dbl(F.sum("showCnt")).alias("shows")
    )
    return agg.withColumn("per_show", F.col("audience") / F.col("shows"))


def accumulation_breaks(feed: DataFrame) -> DataFrame:
    """Area-movie-days where the running sales total did not grow by exactly the day's sales.

    Sales and running total come together from the latest row where both
    parse; each day is compared with the previous calendar day of the same
    area and movie through ``lag`` over that (area, movie) partition.
    """
    both = F.lit(True)
    days = movie_day_values(feed, ["salesAmt", "salesAcc"], together=both, dtype=VALUE_TYPE).where(
        F.col("salesAmt").isNotNull() & F.col("salesAcc").isNotNull()
    )
    day_no = F.unix_date(key_to_date("load_dt"))
    w = Window.partitionBy("areaCd", "movieCd").orderBy("load_dt")
    withprev = days.select(
        "areaCd", "movieCd", "load_dt", "salesAmt", "salesAcc",
        day_no.alias("_day"),
        F.lag(day_no).over(w).alias("_prev_day"),
        F.lag("salesAcc").over(w).alias("_prev_acc"),
    )
    diff = (F.col("salesAcc") - F.col("_prev_acc") - F.col("salesAmt")).cast("decimal(22,2)")
    return withprev.where(F.col("_prev_day") == F.col("_day") - 1).select(
        "areaCd", "movieCd", "load_dt", diff.alias("diff")
    ).where(F.col("diff") != 0)


def run_span(feed: DataFrame) -> DataFrame:
    """Per trimmed movie code: first and last day listed, days listed, areas reached, most areas on one day."""
    seen = (
        feed.select(trimmed_code().alias("movieCd"), "load_dt", "areaCd")
        .where(F.col("movieCd").isNotNull())
        .distinct()
    )
    per_day = seen.groupBy("movieCd", "load_dt").agg(F.count(F.lit(1)).alias("_areas"))
    by_day = per_day.groupBy("movieCd").agg(
        F.min("load_dt").alias("_first"),
        F.max("load_dt").alias("_last"),
        F.count(F.lit(1)).alias("days_listed"),
        F.max("_areas").alias("max_areas_one_day"),
    )
    reach = seen.groupBy("movieCd").agg(F.countDistinct("areaCd").alias("areas"))
    return by_day.join(reach, "movieCd").select(
        "movieCd",
        key_to_date(F.col("_first")).alias("first_day"),
        key_to_date(F.col("_last")).alias("last_day"),
        "days_listed", "areas", "max_areas_one_day",
    )


def new_entries(feed: DataFrame) -> DataFrame:
    """Per day and list labels: distinct (area, movie) pairs newly entering a list."""
    code = trimmed_code()
    return (
        feed.where((F.col("rankOldAndNew") == "NEW") & code.isNotNull())
        .groupBy("load_dt", "multiMovieYn", "repNationCd")
        .agg(F.countDistinct("areaCd", code).alias("n_new"))
    )


def rank_volatility(snapshot: DataFrame) -> DataFrame:
    """Per list (area, both labels) and movie listed on two or more days: rank spread.

    The input is the latest delivery of each list; a movie's rank on a day is
    its smallest whole-number rank there.
    """
    rank = parse_number("rank", SUM_TYPE)
    code = trimmed_code()
    daily = (
        snapshot.select("areaCd", "multiMovieYn", "repNationCd", code.alias("movieCd"), "load_dt", rank.alias("r"))
        .where(F.col("movieCd").isNotNull() & F.col("r").isNotNull() & (F.col("r") == F.floor(F.col("r"))))
        .groupBy("areaCd", "multiMovieYn", "repNationCd", "movieCd", "load_dt")
        .agg(F.min("r").alias("r"))
    )
    return (
        daily.groupBy("areaCd", "multiMovieYn", "repNationCd", "movieCd")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.min("r").cast("int").alias("best_rank"),
            F.max("r").cast("int").alias("worst_rank"),
            F.stddev_pop(_dbl(F.col("r"))).alias("rank_stddev"),
        )
        .where(F.col("n_days") >= 2)
    )


def weekly_share_shift(feed: DataFrame, measure: str = "salesAmt") -> DataFrame:
    """Per area, calendar week and movie: share of the area's weekly total and change from the week before.

    Weekly sums come from movie-day values; the share divides by the
    area-week total (a window over one area-week's movies), and the change
    looks back one calendar week for the same area and movie (NULL when the
    movie had no value that week).  Only area-weeks with a positive total appear.
    """
    days = movie_day_values(feed, [measure], dtype=SUM_TYPE).where(F.col(measure).isNotNull())
    weekly = days.groupBy("areaCd", week_start(F.col("load_dt")).alias("week_start"), "movieCd").agg(
        F.sum(measure).alias("sales")
    )
    area_week = Window.partitionBy("areaCd", "week_start")
    total = F.sum("sales").over(area_week)
    shares = weekly.select(
        "areaCd", "week_start", "movieCd", "sales", total.alias("_total"),
    ).where(F.col("_total") > 0).select(
        "areaCd", "week_start", "movieCd",
        _dbl(F.col("sales")).alias("sales"),
        (_dbl(F.col("sales")) / _dbl(F.col("_total"))).alias("share"),
    )
    by_movie = Window.partitionBy("areaCd", "movieCd").orderBy("week_start")
    prev_week = F.lag("week_start").over(by_movie)
    prev_share = F.lag("share").over(by_movie)
    return shares.select(
        "areaCd", "week_start", "movieCd", "sales", "share",
        F.when(prev_week == F.date_sub(F.col("week_start"), 7), F.col("share") - prev_share).alias("share_change"),
    )
