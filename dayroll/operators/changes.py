"""Comparing a published merged table with freshly merged rows.

Both comparisons bring the two sides together by the movie key
(load_dt, areaCd, movieCd); no key's rows are collected or paired up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayroll.operators.latest import spread

KEY: tuple[str, ...] = ("load_dt", "areaCd", "movieCd")


def _digest(columns: Sequence[str]) -> Column:
    """A digest of a whole row; lengths keep neighbouring values apart, and NULL from an empty text."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def classify_changes(old: DataFrame, new: DataFrame, columns: Sequence[str], key: Sequence[str] = KEY) -> DataFrame:
    """Per key with a non-NULL code: 'inserted', 'deleted', 'updated' or 'same'.

    A row is compared by the SHA-256 digest of all its columns (NULL equal to
    NULL), so keys and digests move instead of whole rows; a key is 'same' only
    when each of its distinct rows is on both sides.  Only keys of days present
    in ``old`` count.
    """
    sides = [
        rows.where(F.col("movieCd").isNotNull()).select(*key, _digest(columns).alias("_row"), F.lit(side).alias("_side"))
        for side, rows in ((1, old), (2, new))
    ]
    per_row = spread(sides[0].unionByName(sides[1]), *key).groupBy(*key, "_row").agg(F.bit_or("_side").alias("_sides"))
    per_key = per_row.groupBy(*key).agg(
        F.max(F.when(F.col("_sides") != 2, 1).otherwise(0)).alias("_in_old"),
        F.max(F.when(F.col("_sides") != 1, 1).otherwise(0)).alias("_in_new"),
        F.min(F.when(F.col("_sides") == 3, 1).otherwise(0)).alias("_all_both"),
    )
    change = (
        F.when(F.col("_in_old") == 0, "inserted")
        .when(F.col("_in_new") == 0, "deleted")
        .when(F.col("_all_both") == 0, "updated")
        .otherwise("same")
    )
    old_days = old.select("load_dt").distinct()
    return per_key.join(old_days, "load_dt", "left_semi").select(*key, change.alias("change"))


def stale_label_rows(old: DataFrame, new: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Old rows whose key has new rows, none of which carries the old row's label pair.

    Both sides' keys and labels meet in one sort, by key and label pair.
    """
    labels = ["multiMovieYn", "repNationCd"]
    sides = [rows.where(F.col("movieCd").isNotNull()).select(*key, *labels, F.lit(n).alias("_new")) for n, rows in enumerate((old, new))]
    rows = spread(sides[0].unionByName(sides[1]), *key)
    rows = rows.withColumn("_kept", F.max("_new").over(Window.partitionBy(*key, *labels)))
    rows = rows.withColumn("n_new", F.sum("_new").over(Window.partitionBy(*key)))
    return rows.where((F.col("_new") == 0) & (F.col("_kept") == 0) & (F.col("n_new") > 0)).select(
        *key,
        F.col("multiMovieYn").alias("old_multi"),
        F.col("repNationCd").alias("old_nation"),
        "n_new",
    )


def upsert_rows(target: DataFrame, source: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Every source row, plus target rows whose key has no source row (NULL keys never match)."""
    kept = target.join(source.select(*key), list(key), "left_anti")
    return source.unionByName(kept.select(*source.columns))
