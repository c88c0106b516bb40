"""Grouped sums of the box-office measures, and what is read off them.

Sums are exact: each text measure is parsed to a wide decimal, summed, and
only the sum is cast to double, so the result does not depend on the order
in which partial sums meet.  Numbers too long for that decimal are summed as
doubles beside it.  Every aggregation here is decomposable, so Spark
combines map-side and shuffles one small row per group and task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayroll.functions.parsing import SUM_TYPE, long_measure_value, measure_value
from dayroll.operators.merge import left_feed, right_feed
from dayroll.spec import DEFAULT_SPEC, BoxOfficeSpec


def sum_parts(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Per group, each measure's exact sum ``_sum_<m>`` and the sum ``_long_<m>`` of its overlong numbers.

    Parts of several groups can be added up with :func:`add_parts`.
    """
    aggs = []
    for m in measures:
        long = long_measure_value(df, m)
        aggs += [F.sum(F.when(long.isNull(), measure_value(df, m))).alias(f"_sum_{m}"), F.sum(long).alias(f"_long_{m}")]
    return df.groupBy(*by).agg(*aggs)


def add_parts(parts: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Add up parts per group of ``by``: ``sum_<m>`` as double, NULL where no value parses."""
    def total(m: str):
        exact, long = F.sum(f"_sum_{m}").cast("double"), F.sum(f"_long_{m}")
        return F.coalesce(exact + long, exact, long).alias(f"sum_{m}")

    return parts.groupBy(*by).agg(*[total(m) for m in measures])


def sum_measures(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One row per group of ``by`` (NULL its own group): ``sum_<m>`` as double for each measure."""
    def total(m: str):
        exact, long = F.col(f"_sum_{m}").cast("double"), F.col(f"_long_{m}")
        return F.coalesce(exact + long, exact, long).alias(f"sum_{m}")

    return sum_parts(df, by, measures).select(*by, *[total(m) for m in measures])


def summarize_by(merged: DataFrame, dimension: str, spec: BoxOfficeSpec = DEFAULT_SPEC) -> DataFrame:
    """A day's sums per value of one label: ``load_dt``, the label, then 14 sums."""
    return sum_measures(merged, [spec.day, dimension], spec.measures)


def label_pair_parts(merged: DataFrame, spec: BoxOfficeSpec = DEFAULT_SPEC) -> DataFrame:
    """Sums per day and pair of both labels, from which either label summary can be added up."""
    return sum_parts(merged, [spec.day, *spec.dims], spec.measures)


def _per_dimension(pairs: DataFrame, spec: BoxOfficeSpec) -> DataFrame:
    # The few rows of label pairs are doubled, not the merged rows.
    dims = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("label")) for d in spec.dims]
    )
    return pairs.select("*", F.inline(dims))


def summaries_of_pairs(pairs: DataFrame, spec: BoxOfficeSpec = DEFAULT_SPEC) -> DataFrame:
    """Both label summaries from the parts of label pairs, as (day, dimension, label, sums...)."""
    return add_parts(_per_dimension(pairs, spec), [spec.day, "dimension", "label"], spec.measures)


def summarize_both(merged: DataFrame, spec: BoxOfficeSpec = DEFAULT_SPEC) -> DataFrame:
    """Both label summaries from one scan, as (day, dimension, label, sums...)."""
    return summaries_of_pairs(label_pair_parts(merged, spec), spec)


def merged_pair_parts(
    feed: DataFrame, spec: BoxOfficeSpec = DEFAULT_SPEC, by: Sequence[str] | None = None, measures: Sequence[str] | None = None
) -> DataFrame:
    """What :func:`label_pair_parts` gives for the merged feed, without merging it.

    A key's ``a`` left and ``b`` right rows merge into ``a × b`` rows, each with
    the left row's values, or the right row's where the left has NULL.  So a
    left row counts once for every right row of its key, and a right row's
    value once for every left row without one.  Counting the rows of a key and
    label is enough for that: however often lists were delivered, no pairs are
    made.  ``by`` are columns of the scope (by default the day).
    """
    keys, by, measures = list(spec.join_keys), list(by or [spec.day]), list(measures or spec.measures)
    left = left_feed(feed, spec).select(*keys, spec.left_dim, *measures)
    right = right_feed(feed, spec).select(*keys, spec.right_dim, *measures)

    partners = right.groupBy(*keys, spec.right_dim).agg(F.count(F.lit(1)).alias("_times"))
    pairs = left.join(partners, keys, "left").withColumn("_times", F.coalesce("_times", F.lit(1)))
    of_left = sum_parts(pairs, [*by, *spec.dims, "_times"], measures)
    kinds = [kind + m for m in measures for kind in ("_sum_", "_long_")]
    of_left = of_left.select(*by, *spec.dims, *((F.col(c) * F.col("_times")).alias(c) for c in kinds))

    gaps = left.groupBy(*keys, spec.left_dim).agg(F.lit(True).alias("_met"), *(F.count_if(F.col(m).isNull()).alias(f"_gaps_{m}") for m in measures))
    filling = right.join(gaps, keys, "left").where(
        F.col("_met").isNull() | reduce(Column.__or__, (F.col(f"_gaps_{m}") > 0 for m in measures))
    )
    sums = []
    for m in measures:
        times = F.coalesce(f"_gaps_{m}", F.lit(1))
        long = long_measure_value(right, m)
        exact = F.when(long.isNull() & (times > 0), measure_value(right, m) * times.cast("decimal(10,0)"))
        sums += [F.sum(exact.cast(SUM_TYPE)).alias(f"_sum_{m}"), F.sum(F.when(times > 0, long * times)).alias(f"_long_{m}")]
    return of_left.unionByName(filling.groupBy(*by, *spec.dims).agg(*sums))


def summarize_merged(feed: DataFrame, dimension: str, spec: BoxOfficeSpec = DEFAULT_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """:func:`summarize_by` of the merged feed, also per column of ``by`` (of the scope), without merging it."""
    by = [spec.day, *by]
    return add_parts(merged_pair_parts(feed, spec, by), [*by, dimension], spec.measures)


def leading_segment(
    summary: DataFrame,
    dimension: str,
    measure: str = "sum_salesAmt",
    day: str = "load_dt",
    by: Sequence[str] = (),
) -> DataFrame:
    """Per day (and ``by``), the non-NULL label(s) with the largest non-NULL ``measure``; ties all kept.

    The window is partitioned by day over a summary that holds one row per
    day and label, so each window partition is a handful of rows.
    """
    keys = [day, *by]
    w = Window.partitionBy(*keys)
    ranked = (
        summary.where(F.col(dimension).isNotNull() & F.col(measure).isNotNull())
        .select(*keys, dimension, measure)
        .withColumn("_top", F.max(measure).over(w))
    )
    return ranked.where(F.col(measure) == F.col("_top")).drop("_top")


def totals_agree(merged: DataFrame, spec: BoxOfficeSpec = DEFAULT_SPEC) -> DataFrame:
    """:func:`totals_of_pairs` of merged rows."""
    return totals_of_pairs(label_pair_parts(merged, spec), spec)


def totals_of_pairs(pairs: DataFrame, spec: BoxOfficeSpec = DEFAULT_SPEC) -> DataFrame:
    """Per day and measure: totals of each label summary and whether they agree.

    The group sums are added as exact decimals and cast to double once, so
    the totals do not depend on the order in which the groups are added.
    """
    per_dim = add_parts(_per_dimension(pairs, spec), [spec.day, "dimension"], spec.measures)
    stacked = per_dim.select(
        spec.day,
        "dimension",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"sum_{m}").alias("total")) for m in spec.measures])),
    )
    left, right = spec.dims
    out = stacked.groupBy(spec.day, "measure").agg(
        F.max(F.when(F.col("dimension") == left, F.col("total"))).alias("total_multi"),
        F.max(F.when(F.col("dimension") == right, F.col("total"))).alias("total_nation"),
    )
    return out.select(
        spec.day,
        "measure",
        "total_multi",
        "total_nation",
        F.coalesce(F.col("total_multi") == F.col("total_nation"),
                   F.col("total_multi").isNull() & F.col("total_nation").isNull()).alias("agree"),
    )
