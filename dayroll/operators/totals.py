"""What running totals and late deliveries tell about a day's values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayroll.functions.dates import date_to_key, key_to_date, utc_date
from dayroll.functions.parsing import SUM_TYPE, VALUE_TYPE, parse_number
from dayroll.operators.latest import recency, trimmed_code

# Each measure's day value and running total.
RUNNING_TOTALS: dict[str, tuple[str, str]] = {"sales": ("salesAmt", "salesAcc"), "audience": ("audiCnt", "audiAcc")}


def unlisted_days(feed: DataFrame) -> DataFrame:
    """Per measure, area and film, each run of days without values, and what they add up to.

    The amount is how far the running total grew between the listed days around
    the gap, less the value of the later one.
    """
    pairs = {m: F.struct(*[parse_number(c, SUM_TYPE).alias(a) for c, a in zip(columns, ("value", "total"))]) for m, columns in RUNNING_TOTALS.items()}
    rows = feed.select("load_dt", "areaCd", trimmed_code().alias("movieCd"), recency().alias("_order"), *[p.alias(m) for m, p in pairs.items()])
    both = {m: F.col(f"{m}.value").isNotNull() & F.col(f"{m}.total").isNotNull() for m in pairs}
    days = rows.where("movieCd IS NOT NULL").groupBy("load_dt", "areaCd", "movieCd").agg(
        *[F.max_by(f"{m}.{part}", F.when(both[m], F.col("_order"))).alias(f"{m}_{part}") for m in pairs for part in ("value", "total")]
    )
    measures = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_value").alias("value"), F.col(f"{m}_total").alias("total")) for m in pairs
    ])
    listed = days.select("areaCd", "movieCd", key_to_date("load_dt").alias("day"), F.inline(measures)).where("total IS NOT NULL")
    run = Window.partitionBy("measure", "areaCd", "movieCd").orderBy("day")
    gaps = listed.withColumns({"_day": F.lag("day").over(run), "_total": F.lag("total").over(run)})
    missed = F.date_diff("day", "_day") - 1
    return gaps.where(missed > 0).select(
        "measure", "areaCd", "movieCd",
        date_to_key(F.date_add("_day", 1)).alias("first_day"), date_to_key(F.date_sub("day", 1)).alias("last_day"),
        missed.alias("days"), (F.col("total") - F.col("value") - F.col("_total")).cast("double").alias("amount"),
    )


def known_by_arrival(feed: DataFrame, measure: str = "salesAmt") -> DataFrame:
    """Per target day and arrival day: what was known of the day's sales by then, and what that arrival added or corrected.

    A film's value in an area is the latest usable one.  Rows without a code
    or a usable value count as arrivals only.
    """
    value = F.when(F.col("code").isNotNull(), F.col("value"))
    film = ["load_dt", "areaCd", "code"]
    arrived = feed.select(
        "load_dt", "areaCd", trimmed_code().alias("code"), utc_date("fetched_at").alias("arrival_day"),
        recency().alias("_order"), parse_number(measure, VALUE_TYPE).alias("value"),
    ).groupBy(*film, "arrival_day").agg(F.max_by(value, F.when(value.isNotNull(), F.col("_order"))).alias("value"))
    earlier = Window.partitionBy(*film).orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, -1)
    steps = arrived.withColumn("_before", F.last("value", ignorenulls=True).over(earlier))
    per_day = steps.groupBy("load_dt", "arrival_day").agg(*[
        F.coalesce(F.sum(F.when(which, amount)), F.lit(0)).alias(name)
        for name, which, amount in [
            ("added", F.col("_before").isNull(), F.col("value")),
            ("corrected", F.col("_before").isNotNull(), F.col("value") - F.col("_before")),
        ]
    ])
    day = Window.partitionBy("load_dt").orderBy("arrival_day")
    known = per_day.withColumn("known", F.sum(F.col("added") + F.col("corrected")).over(day.rowsBetween(Window.unboundedPreceding, 0)))
    final = F.last("known").over(day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).cast("double")
    return known.select(
        "load_dt", "arrival_day", F.date_diff("arrival_day", key_to_date("load_dt")).alias("delay_days"),
        F.col("known").cast("double").alias("known_sales"), F.col("added").cast("double").alias("added_sales"),
        F.col("corrected").cast("double").alias("corrected_sales"),
        F.try_divide(F.col("known").cast("double"), final).alias("final_share"),
    )
