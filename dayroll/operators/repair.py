"""Repairing codes and labels, so that films are merged and filed as one.

The plain merge takes codes and labels as the feed has them: a code with a
trailing space is another film, a lower-case label another category, and a
list fetched twice multiplies rows.  The repaired merge gives each film one
row per area and day instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayroll.operators.latest import trimmed_code
from dayroll.spec import MERGED_COLUMNS

LABEL_VALUES: dict[str, tuple[str, str]] = {"multiMovieYn": ("Y", "N"), "repNationCd": ("K", "F")}
KEY: tuple[str, ...] = ("load_dt", "areaCd", "movieCd")


def repaired_label(column: str) -> Column:
    """A label in upper case without spaces around it; NULL unless it is one of the column's two values."""
    label = F.upper(F.trim(F.col(column)))
    return F.when(label.isin(*LABEL_VALUES[column]), label)


def codes_by_title(feed: DataFrame) -> DataFrame:
    """Trimmed titles that come with exactly one code: title, code."""
    named = feed.select(F.trim("movieNm").alias("title"), trimmed_code().alias("code")).where("title <> '' AND code IS NOT NULL")
    codes = named.groupBy("title").agg(F.min("code").alias("code"), F.max("code").alias("_last"))
    return codes.where("code = _last").select("title", "code")


def uncoded_rows(feed: DataFrame) -> DataFrame:
    """Feed rows without a code, unchanged, and ``code``: that of their title, if there is just one.

    Only these few rows are joined with the titles; all others keep their place.
    """
    lacking = feed.where(trimmed_code().isNull()).withColumn("_title", F.trim("movieNm"))
    return lacking.join(codes_by_title(feed), F.col("_title") == F.col("title"), "left").select(*feed.columns, "code")


def merge_repaired(feed: DataFrame, uncoded: DataFrame) -> DataFrame:
    """One merged row per day, area and film, over rows with a code and those of ``uncoded`` that got one.

    Each column has the first value there is: film-category lists come before
    nation lists, and both before lists with two labels or none; within each,
    the latest row counts.  The choice is a minimum, so rows of a list that was
    fetched many times are reduced before the shuffle.
    """
    coded = feed.withColumn("code", trimmed_code()).where("code IS NOT NULL")
    rows = coded.unionByName(uncoded.where("code IS NOT NULL")).withColumn("movieCd", F.col("code"))
    rows = rows.withColumns({c: repaired_label(c) for c in LABEL_VALUES})
    multi, nation = F.col("multiMovieYn").isNotNull(), F.col("repNationCd").isNotNull()
    kind = F.when(multi & ~nation, 0).when(nation & ~multi, 1).otherwise(2)
    # The complement turns the order of whole numbers round and cannot overflow.
    place = [kind, F.bitwise_not(F.unix_micros("fetched_at")), F.bitwise_not(F.col("request_id")), F.col("rnum")]
    rows = rows.withColumn("_place", F.struct(*place))

    def first(column: str) -> Column:
        value = F.col(column)
        return F.min(F.when(value.isNotNull(), F.struct(F.col("_place"), value.alias("value")))).getField("value").alias(column)

    return rows.groupBy(*KEY).agg(*[first(c) for c in MERGED_COLUMNS if c not in KEY]).select(*MERGED_COLUMNS)


def master_labels(movie_info: DataFrame) -> DataFrame:
    """Both labels of each trimmed code, from its row changed last: code, master_multiMovieYn, master_repNationCd."""
    newest = F.struct(
        F.coalesce(F.bitwise_not(F.unix_micros("updated_at")), F.lit(2**63 - 1)).alias("age"), "movieCd", *LABEL_VALUES
    )
    films = movie_info.where("movieCd IS NOT NULL").groupBy(F.trim("movieCd").alias("code")).agg(F.min(newest).alias("_film"))
    return films.select("code", *[F.col("_film").getField(c).alias(f"master_{c}") for c in LABEL_VALUES])


def relabelled(merged: DataFrame, movie_info: DataFrame) -> DataFrame:
    """``merged`` with the labels that the master has for each film, and ``changed``: whether either differs from before."""
    labels = {c: F.coalesce(f"master_{c}", c) for c in LABEL_VALUES}
    changed = [~labels[c].eqNullSafe(F.col(c)) for c in LABEL_VALUES]
    joined = merged.join(master_labels(movie_info), F.trim(merged["movieCd"]) == F.col("code"), "left")
    return joined.select(*[labels.get(c, F.col(c)).alias(c) for c in merged.columns], (changed[0] | changed[1]).alias("changed"))
