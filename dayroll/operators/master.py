"""Joining the feed with the movie master and the area table.

The movie master and the area table are dimension tables: one row per
movie or area, growing slowly compared with the feed.  Joins against them
are plain equi-joins on trimmed codes; Spark broadcasts them when their
measured size is under the broadcast threshold and sort-merges otherwise,
and adaptive execution splits the partition of a movie that holds a large
share of the rows.  Aggregations that only need one value per movie are
done *before* the join, so the join sees one row per movie, not per feed row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayroll.functions.dates import key_to_date
from dayroll.functions.parsing import SUM_TYPE
from dayroll.operators.analytics import national
from dayroll.operators.latest import movie_day_values, recency, trimmed_code


def master_by_code(movie_info: DataFrame, *columns: str) -> DataFrame:
    """The movie master keyed by its trimmed code (``code``), with the named columns."""
    return movie_info.select(trimmed_code().alias("code"), *columns).where(F.col("code").isNotNull())


def orphan_codes(feed: DataFrame, movie_info: DataFrame) -> DataFrame:
    """Trimmed feed codes the master does not know: rows carrying them, first and last day."""
    rows = feed.select(trimmed_code().alias("movieCd"), "load_dt").where(F.col("movieCd").isNotNull())
    per_code = rows.groupBy("movieCd").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("load_dt").alias("first_day"),
        F.max("load_dt").alias("last_day"),
    )
    known = master_by_code(movie_info)
    return per_code.join(known, per_code["movieCd"] == known["code"], "left_anti")


def label_conflicts(feed: DataFrame, movie_info: DataFrame) -> DataFrame:
    """Feed labels that differ from the master's label of the same movie, with row counts."""
    rows = feed.select(trimmed_code().alias("movieCd"), "multiMovieYn", "repNationCd").where(
        F.col("movieCd").isNotNull()
    )
    kinds = F.array(
        F.struct(F.lit("multi").alias("kind"), F.col("multiMovieYn").alias("feed_label")),
        F.struct(F.lit("nation").alias("kind"), F.col("repNationCd").alias("feed_label")),
    )
    per_label = (
        rows.select("movieCd", F.inline(kinds))
        .where(F.col("feed_label").isNotNull())
        .groupBy("movieCd", "kind", "feed_label")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    master = master_by_code(movie_info, "multiMovieYn", "repNationCd")
    joined = per_label.join(master, per_label["movieCd"] == master["code"], "inner")
    master_label = F.when(F.col("kind") == "multi", F.col("multiMovieYn")).otherwise(F.col("repNationCd"))
    return joined.select(
        "movieCd", "kind", master_label.alias("master_label"), "feed_label", "n_rows"
    ).where(~F.col("feed_label").eqNullSafe(F.col("master_label")))


def enrich_merged(merged: DataFrame, movie_info: DataFrame) -> DataFrame:
    """Merged rows with the master's English title, genres, nations and labels (NULL without a match)."""
    master = master_by_code(
        movie_info, "movieNmEn", "genres", "nations",
        F.col("multiMovieYn").alias("master_multi"), F.col("repNationCd").alias("master_nation"),
    )
    keyed = merged.withColumn("_code", F.trim(F.col("movieCd")))
    out = keyed.join(master, keyed["_code"] == master["code"], "left")
    return out.select(*merged.columns, "movieNmEn", "genres", "nations", "master_multi", "master_nation")


def opening_week(feed: DataFrame, movie_info: DataFrame, first: _dt.date, last: _dt.date, days: int = 7) -> DataFrame:
    """Movies opening in ``first..last``: national audience over their first ``days`` days."""
    movies = master_by_code(movie_info, F.col("movieCd").alias("master_code"), "openDt").where(
        F.col("openDt").between(F.lit(first), F.lit(last))
    )
    until = last + _dt.timedelta(days=days - 1)
    weeks = feed.where(F.col("load_dt").between(int(f"{first:%Y%m%d}"), int(f"{until:%Y%m%d}")))
    nat = national(weeks, "audiCnt").withColumn("_d", key_to_date(F.col("load_dt")))
    cond = (
        (movies["code"] == nat["movieCd"])
        & (nat["_d"] >= movies["openDt"])
        & (nat["_d"] <= F.date_add(movies["openDt"], days - 1))
    )
    joined = movies.join(nat, cond, "left")
    return joined.groupBy(F.col("master_code").alias("movieCd"), "openDt").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("week_audience"),
        F.count("value").alias("days_with_value"),
    )


def sales_by_genre(feed: DataFrame, movie_info: DataFrame) -> DataFrame:
    """Per genre: sales summed over movies credited fully to each of their distinct genres."""
    days = movie_day_values(feed, ["salesAmt"], dtype=SUM_TYPE)
    per_movie = days.groupBy("movieCd").agg(F.sum("salesAmt").alias("sales"))
    master = master_by_code(movie_info, "genres")
    joined = per_movie.join(master, per_movie["movieCd"] == master["code"], "left")
    genres = F.when(F.size(F.array_distinct("genres")) > 0, F.array_distinct("genres"))
    exploded = joined.select("movieCd", "sales", F.explode_outer(genres).alias("genre"))
    return exploded.groupBy("genre").agg(
        F.sum("sales").cast("double").alias("sales"),
        F.countDistinct("movieCd").alias("movies"),
    )


def sales_by_province(feed: DataFrame, areas: DataFrame) -> DataFrame:
    """Per province and day: sales, distinct movies, and areas with a value."""
    days = movie_day_values(feed, ["salesAmt"], dtype=SUM_TYPE)
    located = days.join(areas.select("areaCd", "upperCd"), "areaCd", "left")
    return located.groupBy("upperCd", "load_dt").agg(
        F.sum("salesAmt").cast("double").alias("sales"),
        F.countDistinct("movieCd").alias("n_movies"),
        F.countDistinct(F.when(F.col("salesAmt").isNotNull(), F.col("areaCd"))).alias("n_areas"),
    )


def nation_share(feed: DataFrame, movie_info: DataFrame, unknown: str = "unknown") -> DataFrame:
    """Per day and the master's nation label: sales and share of the day's total."""
    days = movie_day_values(feed, ["salesAmt"], dtype=SUM_TYPE)
    per_movie_day = days.groupBy("load_dt", "movieCd").agg(F.sum("salesAmt").alias("sales"))
    master = master_by_code(movie_info, "repNationCd")
    joined = per_movie_day.join(master, per_movie_day["movieCd"] == master["code"], "left")
    label = F.when(F.col("code").isNull(), F.lit(unknown)).otherwise(F.col("repNationCd"))
    per_label = joined.groupBy("load_dt", label.alias("repNationCd")).agg(F.sum("sales").alias("sales"))
    # One row per day and label: each window partition is a handful of rows.
    day_total = F.sum("sales").over(Window.partitionBy("load_dt"))
    return per_label.select(
        "load_dt", "repNationCd", F.col("sales").cast("double").alias("sales"),
        F.when(day_total != 0, F.col("sales").cast("double") / day_total.cast("double")).alias("share"),
    )


def label_drift(feed: DataFrame) -> DataFrame:
    """Per movie and label kind, the days whose set of feed labels differs from the previous listed day.

    A day's labels are the distinct non-NULL values of that kind in the
    movie's feed rows, sorted (a handful at most, as labels come from a
    small domain); the comparison looks back one listed day per movie.
    """
    kinds = F.array(
        F.struct(F.lit("multi").alias("kind"), F.col("multiMovieYn").alias("label")),
        F.struct(F.lit("nation").alias("kind"), F.col("repNationCd").alias("label")),
    )
    rows = feed.select(trimmed_code().alias("movieCd"), "load_dt", F.inline(kinds)).where(
        F.col("movieCd").isNotNull() & F.col("label").isNotNull()
    )
    daily = rows.groupBy("movieCd", "kind", "load_dt").agg(F.array_sort(F.collect_set("label")).alias("labels"))
    w = Window.partitionBy("movieCd", "kind").orderBy("load_dt")
    with_prev = daily.select(
        "movieCd", "kind", "load_dt", F.lag("load_dt").over(w).alias("prev_day"),
        F.lag("labels").over(w).alias("prev_labels"), "labels",
    )
    return with_prev.where(F.col("prev_labels").isNotNull() & (F.col("prev_labels") != F.col("labels")))


def written_date(column: str = "openDt"):
    """The day that a text gives as yyyy-MM-dd, spaces around it aside; else NULL."""
    text = F.trim(F.col(column))
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def complete_master(movie_info: DataFrame, feed: DataFrame) -> DataFrame:
    """The movie master plus the films that only the feed has; gaps in opening days and labels filled.

    A film's value comes from its latest feed row that has a usable one;
    among copies of equal time and request, the smallest text counts.  No
    value that the master has is changed.
    """
    def label(name: str, *values: str):
        text = F.trim(F.col(name))
        return F.when(text.isin(*values), text)

    name = F.trim(F.col("movieNm"))
    usable = {
        "movieNm": F.when(name != "", name), "openDt": written_date(),
        "multiMovieYn": label("multiMovieYn", "Y", "N"), "repNationCd": label("repNationCd", "K", "F"),
    }
    rows = feed.select(trimmed_code().alias("_code"), "fetched_at", "request_id", *[v.alias(c) for c, v in usable.items()])
    per_request = rows.where(F.col("_code").isNotNull()).groupBy("_code", "fetched_at", "request_id").agg(
        *[F.min(c).alias(c) for c in usable]
    )
    films = per_request.groupBy("_code").agg(
        F.max("fetched_at").alias("_seen"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), recency())).alias(f"_{c}") for c in usable],
    )
    joined = movie_info.withColumn("_key", trimmed_code()).join(films, F.col("_key") == F.col("_code"), "full")
    new = F.col("movieCd").isNull()
    values = {
        "movieCd": F.coalesce("movieCd", "_code"),
        "movieNm": F.when(new, F.col("_movieNm")).otherwise(F.col("movieNm")),
        "updated_at": F.when(new, F.col("_seen")).otherwise(F.col("updated_at")),
        **{c: F.coalesce(c, f"_{c}") for c in ("openDt", "multiMovieYn", "repNationCd")},
    }
    return joined.select(*[values.get(c, F.col(c)).alias(c) for c in movie_info.columns])


def cohort_curves(feed: DataFrame, movie_info: DataFrame) -> DataFrame:
    """Per opening week and day since opening: films with a national audience, their mean, and the week's films.

    The master's earliest opening day counts, or else the feed's earliest;
    films with neither are left out.
    """
    known = movie_info.groupBy(trimmed_code().alias("movieCd")).agg(F.min("openDt").alias("_master"))
    told = feed.groupBy(trimmed_code().alias("movieCd")).agg(F.min(written_date()).alias("_feed"))
    opened = F.coalesce("_master", "_feed")
    days = (
        national(feed).join(known, "movieCd", "left").join(told, "movieCd", "left").where(opened.isNotNull())
        .select(
            "movieCd", "value", F.trunc(opened, "week").alias("opening_week"),
            F.date_diff(key_to_date("load_dt"), opened).alias("days_since_opening"),
        )
    )
    curves = days.groupBy("opening_week", "days_since_opening").agg(
        F.count("value").alias("films"), F.sum("value").cast("double").alias("_sum")
    )
    cohorts = days.groupBy("opening_week").agg(F.countDistinct("movieCd").alias("cohort_films"))
    return curves.join(cohorts, "opening_week").select(
        "opening_week", "days_since_opening", "films", (F.col("_sum") / F.col("films")).alias("avg_audience"), "cohort_films"
    )


def sales_drivers(facts: DataFrame, movie_info: DataFrame) -> DataFrame:
    """Per day and label of the master: sales and the four factors that make them up."""
    parts = {"sales": "salesAmt", "shows": "showCnt", "audience": "audiCnt"}
    per_film = facts.groupBy("load_dt", "movieCd").agg(*[F.sum(m).alias(name) for name, m in parts.items()])
    labelled = per_film.join(movie_info.select("movieCd", "multiMovieYn", "repNationCd"), "movieCd", "left")
    dims = F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("label")) for d in ("multiMovieYn", "repNationCd")
    ])
    sums = labelled.select("load_dt", *parts, F.inline(dims)).groupBy("load_dt", "dimension", "label").agg(
        F.count(F.lit(1)).alias("films"), *[F.sum(name).cast("double").alias(name) for name in parts]
    )
    return sums.select(
        "*", F.try_divide("shows", "films").alias("shows_per_film"), F.try_divide("audience", "shows").alias("audience_per_show"),
        F.try_divide("sales", "audience").alias("sales_per_viewer"),
    )
