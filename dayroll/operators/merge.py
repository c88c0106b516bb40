"""Reconciling the two partial label feeds into merged rows.

A ranked list is requested once per label filter, so one movie of one area
and day arrives as (up to) two partial rows: the *left* feed carries
``multiMovieYn`` and lacks ``repNationCd``, the *right* feed the reverse.  The
merge pairs them with a full outer equi-join on the movie key inside each
(day, area) scope and takes, column by column, the left value or else the
right one.  Its rules, all kept exactly:

* a key with ``a`` left and ``b`` right rows gives ``a × b`` rows;
* a row with both labels NULL is on both sides and pairs with itself;
* a row with both labels set is on neither side and is dropped;
* a NULL key matches nothing, so such a row with both labels NULL comes out twice.

Physical plan.  Adaptive execution can split a skewed key, for example of a
list delivered many times over, in a left outer join and in an anti join, but
not in a full outer join.  So the join runs as a left outer join plus an anti
join for the right rows without a partner.  The anti join reads the right
side's exchange again (Spark reuses it), so the shuffle volume is that of one
full outer join plus the key columns of the left side.  Right rows with a NULL
key can never match and bypass both joins.

Rows whose area-days already lie in one partition each can be merged in place,
by windows over the movie key instead of joins, which would move them again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayroll.spec import DEFAULT_SPEC, BoxOfficeSpec


def quoted(name: str) -> Column:
    """A column by its exact name, even one with spaces, dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def where_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, all columns kept: one partial feed."""
    return df.where(quoted(column).isNull())


def left_feed(df: DataFrame, spec: BoxOfficeSpec = DEFAULT_SPEC) -> DataFrame:
    """The feed that lacks the right label (it carries the left one)."""
    return where_missing(df, spec.right_dim)


def right_feed(df: DataFrame, spec: BoxOfficeSpec = DEFAULT_SPEC) -> DataFrame:
    """The feed that lacks the left label (it carries the right one)."""
    return where_missing(df, spec.left_dim)


def coalesce_columns(joined: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For every column take ``l_<column>`` or else ``r_<column>``; order kept."""
    return joined.select(*[F.coalesce(quoted("l_" + c), quoted("r_" + c)).alias(c) for c in columns])


def full_outer_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join (NULL keys never match), whose skewed keys Spark can split.

    Returns the columns of both sides, named ``l_<column>`` and ``r_<column>``,
    and ``how``: 'matched', 'left_only' or 'right_only'.
    """
    # Columns are renamed after the joins only: both joins then shuffle equal rows, which Spark does once.
    keyed = right.where(_not_null(keys))
    pairs = _joined(left, keyed, keys, "left").withColumn(
        "how", F.when(quoted("r_" + keys[0]).isNotNull(), "matched").otherwise("left_only")
    )
    left_keys = left.where(_not_null(keys)).select(*[quoted(k) for k in keys])
    alone = keyed.join(left_keys, list(keys), "left_anti").unionByName(right.where(~_not_null(keys)))
    alone = alone.select(*[quoted(c).alias("r_" + c) for c in right.columns], F.lit("right_only").alias("how"))
    return pairs.unionByName(alone, allowMissingColumns=True)


def _joined(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """An equi-join with the columns of both sides as ``l_<column>`` and ``r_<column>``."""
    def of(side: str, name: str) -> Column:
        return F.col(f"{side}.`" + name.replace("`", "``") + "`")

    cond = F.lit(True)
    for k in keys:
        cond = cond & (of("l", k) == of("r", k))
    return left.alias("l").join(right.alias("r"), cond, how).select(
        *[of("l", c).alias("l_" + c) for c in left.columns], *[of("r", c).alias("r_" + c) for c in right.columns]
    )


def _not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & quoted(k).isNotNull()
    return cond


def merge_parts(
    df: DataFrame, spec: BoxOfficeSpec = DEFAULT_SPEC, columns: Sequence[str] | None = None
) -> DataFrame:
    """The merge, with a ``how`` column saying how each row came about.

    ``how`` is 'matched' (a left row with a right partner), 'left_only' or
    'right_only'.  ``columns`` defaults to the spec's merged columns.
    """
    cols = list(columns or spec.columns)
    keys = list(spec.join_keys)
    carried = [c for c in df.columns if c in cols or c in keys]
    left = left_feed(df, spec).select(*[quoted(c) for c in carried])
    right = right_feed(df, spec).select(*[quoted(c) for c in carried])
    joined = full_outer_join(left, right, keys)
    return joined.select(*[F.coalesce(quoted("l_" + c), quoted("r_" + c)).alias(c) for c in cols], "how")


def merge_feeds(
    df: DataFrame, spec: BoxOfficeSpec = DEFAULT_SPEC, columns: Sequence[str] | None = None, in_place: bool = False
) -> DataFrame:
    """Merged rows: one per matched pair or partnerless row, in ``columns`` order.

    ``in_place`` is for rows that are already partitioned by a part of the
    join keys: none of them moves again.  A key's right rows must then fit in
    a task's memory, as those of single deliveries do.
    """
    if in_place:
        return _merge_in_place(df, spec, list(columns or spec.columns))
    return merge_parts(df, spec, columns).drop("how")


def _merge_in_place(df: DataFrame, spec: BoxOfficeSpec, cols: Sequence[str]) -> DataFrame:
    """The merge without joins: each left row gets the right rows of its key beside it."""
    on_left, on_right = quoted(spec.right_dim).isNull(), quoted(spec.left_dim).isNull()
    keyed, key = _not_null(spec.join_keys), Window.partitionBy(*[quoted(k) for k in spec.join_keys])
    row = F.struct(*[quoted(c) for c in cols])
    nobody, no_row = F.array(F.lit(None).cast(df.select(row).schema[0].dataType)), F.array()
    rows = df.select(
        row.alias("_row"), on_left.alias("_left"), on_right.alias("_right"),
        F.collect_list(F.when(keyed & on_right, row)).over(key).alias("_rights"),
        F.count(F.when(keyed & on_left, 1)).over(key).alias("_lefts"),
    )
    partners = F.when(F.col("_left"), F.when(F.size("_rights") > 0, F.col("_rights")).otherwise(nobody)).otherwise(no_row)
    alone = F.when(F.col("_right") & (F.col("_lefts") == 0), nobody).otherwise(no_row)
    pairs = rows.select("_row", F.explode(F.concat(partners, alone)).alias("_partner"))
    return pairs.select(*[F.coalesce(F.col("_row")[c], F.col("_partner")[c]).alias(c) for c in cols])


def merge_feeds_full_outer(
    df: DataFrame, spec: BoxOfficeSpec = DEFAULT_SPEC, columns: Sequence[str] | None = None
) -> DataFrame:
    """The same merge as one full outer join, the literal form of the rules."""
    cols = list(columns or spec.columns)
    left = left_feed(df, spec).select(*[quoted(c) for c in cols])
    right = right_feed(df, spec).select(*[quoted(c) for c in cols])
    return coalesce_columns(_joined(left, right, spec.join_keys, "full"), cols)


def merge_counts(df: DataFrame, spec: BoxOfficeSpec = DEFAULT_SPEC) -> DataFrame:
    """Per day: how many merged rows there are, and how they come about, without building them.

    A key with ``a`` left and ``b`` right rows gives ``a × b`` matched rows,
    so counting both sides per key is enough.
    """
    keys = list(spec.join_keys)
    per_key = df.groupBy(*[quoted(k) for k in keys]).agg(
        F.count(F.when(quoted(spec.right_dim).isNull(), 1)).alias("_l"),
        F.count(F.when(quoted(spec.left_dim).isNull(), 1)).alias("_r"),
    )
    left, right = F.col("_l"), F.col("_r")
    pairs = F.when(_not_null(keys), left * right).otherwise(0)
    counts = per_key.groupBy(quoted(spec.day)).agg(
        F.sum(pairs).alias("n_matched"),
        F.sum(F.when(pairs == 0, left).otherwise(0)).alias("n_left_only"),
        F.sum(F.when(pairs == 0, right).otherwise(0)).alias("n_right_only"),
    )
    total = F.col("n_matched") + F.col("n_left_only") + F.col("n_right_only")
    return counts.select(quoted(spec.day), total.alias("n_merged"), "n_matched", "n_left_only", "n_right_only")


def stamp_day(df: DataFrame, day: int, column: str = "load_dt") -> DataFrame:
    """Put the run's day first as a constant integer column (replacing any column of that name)."""
    rest = [quoted(c) for c in df.columns if c != column]
    return df.select(F.lit(int(day)).cast("int").alias(column), *rest)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """Up to ``n`` rows; in a fixed order (ascending, NULLs first) when ``order_by`` is given."""
    if order_by:
        df = df.orderBy(*[quoted(c).asc_nulls_first() for c in order_by])
    return df.limit(n)
