"""Latest usable values and latest deliveries.

Lists are refetched (with corrected numbers) and delivered more than once, so
one movie of one area and day can have many feed rows.  Two ways of choosing
among them are offered:

* per value: for each key and each measure separately, the parsed value of
  the most recent row (by ``fetched_at``, then ``request_id``) in which that
  measure parses — see :func:`latest_usable`;
* per list: keep only the rows of each list's most recent delivery — see
  :func:`latest_list_snapshot`.

The first is a single hash aggregation, the second a single sort within lists.
For the aggregation, the recency of a row is packed into one exact
``decimal(38,0)`` (epoch microseconds, then the request id) so that
``max_by`` runs in Spark's hash aggregate with map-side combining instead of
falling back to sort-based aggregation on a struct.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayroll.functions.parsing import VALUE_TYPE, parse_number
from dayroll.spec import FEED_SCHEMA

_ORDER_TYPE = T.DecimalType(38, 0)
_ID_SHIFT = 10**20  # room for any request id once shifted to be non-negative
_ID_OFFSET = 2**63


def recency(ts: str = "fetched_at", tiebreak: str = "request_id") -> Column:
    """One exact number that orders rows by ``ts``, then by ``tiebreak``."""
    micros = F.unix_micros(F.col(ts)).cast(_ORDER_TYPE)
    ident = F.col(tiebreak).cast(_ORDER_TYPE) + F.lit(Decimal(_ID_OFFSET)).cast(_ORDER_TYPE)
    return (micros * F.lit(Decimal(_ID_SHIFT)).cast(_ORDER_TYPE) + ident).cast(_ORDER_TYPE)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys`` into the session's number of shuffle partitions.

    Adaptive execution merges partitions of narrow rows until about one per core
    is left, so a task's memory would grow with the table; it leaves a given number alone.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


_TASK_ROWS = 100_000  # about 50 MB of feed rows


def by_area_day(rows: DataFrame) -> DataFrame:
    """Feed or merged rows with each area-day in one partition; the number of partitions grows with the rows.

    Adaptive execution would leave about one partition per core, whose rows a
    task then has to spill while it sorts them.  Neighbouring area-days stay
    together: a partition holds few days, and like rows compress well on the way.
    """
    n = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // _TASK_ROWS + 1)
    return rows.repartitionByRange(n, "load_dt", "areaCd")


def trimmed_code(column: str = "movieCd") -> Column:
    """Movie code trimmed of spaces; NULL when absent or empty."""
    t = F.trim(F.col(column))
    return F.when(t != "", t)


def latest_usable(
    df: DataFrame,
    keys: Sequence[str | Column],
    values: Mapping[str, Column],
    usable: Column | None = None,
    order: Column | None = None,
) -> DataFrame:
    """Per key, each value taken from the most recent row where it is usable.

    ``values`` maps output names to value expressions.  With ``usable`` None,
    each value is chosen separately among the rows where it is non-NULL;
    otherwise all values come together from the most recent row where
    ``usable`` holds.  Keys whose values are all unusable still appear, with NULLs.
    """
    order = recency() if order is None else order
    aggs = []
    for name, value in values.items():
        ok = value.isNotNull() if usable is None else usable
        aggs.append(F.max_by(value, F.when(ok, order)).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def movie_day_values(
    feed: DataFrame,
    measures: Sequence[str],
    together: Column | None = None,
    dtype: T.DataType = VALUE_TYPE,
) -> DataFrame:
    """One row per (load_dt, areaCd, trimmed movieCd) with the latest usable parsed measures.

    NULL and empty codes are left out.  With ``together`` given, the measures
    come jointly from the most recent row where all of them parse and
    ``together`` holds; otherwise each measure is chosen on its own.
    """
    keyed = feed.select(
        "load_dt", "areaCd", trimmed_code().alias("movieCd"), "fetched_at", "request_id",
        *[parse_number(m, dtype).alias(m) for m in measures],
    ).where(F.col("movieCd").isNotNull())
    values = {m: F.col(m) for m in measures}
    usable = None
    if together is not None:
        usable = together
        for m in measures:
            usable = usable & F.col(m).isNotNull()
    return latest_usable(keyed, ["load_dt", "areaCd", "movieCd"], values, usable)


FACT_MEASURES: tuple[str, ...] = ("salesAmt", "salesAcc", "audiCnt", "audiAcc", "scrnCnt", "showCnt")

FACTS_SCHEMA = T.StructType(
    [T.StructField("load_dt", T.IntegerType()), T.StructField("areaCd", T.StringType()), T.StructField("movieCd", T.StringType())]
    + [T.StructField(m, VALUE_TYPE) for m in FACT_MEASURES]
)


def movie_day_facts(feed: DataFrame) -> DataFrame:
    """One typed row per day, area and movie, each measure its latest usable value."""
    return movie_day_values(feed, FACT_MEASURES).select(*FACTS_SCHEMA.names)


LIST_KEYS: tuple[str, ...] = ("load_dt", "areaCd", "multiMovieYn", "repNationCd")


def latest_list_snapshot(feed: DataFrame) -> DataFrame:
    """For every ranked list, the distinct rows of its most recent delivery.

    A list is one (load_dt, areaCd, multiMovieYn, repNationCd), NULL labels
    equal; its latest delivery is the request of its row with the greatest
    ``fetched_at`` (ties to the larger request id).  Whole rows move and are
    sorted once, by list and recency: a list's first row then names its latest
    request, and copies, which are equal in request id and position, follow one
    another.  A feed that is already partitioned by day and area doesn't move again.
    """
    cols = [f.name for f in FEED_SCHEMA.fields]
    newest_first = Window.partitionBy(*LIST_KEYS).orderBy(F.desc("fetched_at"), F.desc("request_id"), "rnum")
    copy = (F.lag("request_id").over(newest_first) == F.col("request_id")) & (F.lag("rnum").over(newest_first) == F.col("rnum"))
    rows = feed.select(*cols, F.first("request_id").over(newest_first).alias("_latest"), copy.alias("_copy"))
    return rows.where((F.col("request_id") == F.col("_latest")) & ~F.coalesce("_copy", F.lit(False))).select(*cols)
