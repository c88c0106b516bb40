"""Data-quality checks on the raw feed and the fetch log.

All checks are grouped aggregations that combine map-side; none collects a
group.  The one check that needs an order-dependent per-group algorithm
(concordant pairs in a delivered list) runs on Arrow batches per delivery,
after copies are removed, see :func:`rank_order_pairs`.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayroll.functions.dates import day_key, day_start, key_to_date
from dayroll.functions.parsing import VALUE_TYPE, classify_text, parse_number
from dayroll.operators.latest import LIST_KEYS, spread
from dayroll.spec import DEFAULT_SPEC, MEASURES, BoxOfficeSpec

_MICROS_PER_HOUR = 3_600_000_000


def utc_instant(value: _dt.datetime | str) -> Column:
    """A timestamp literal for a UTC instant, independent of the session time zone."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (value - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def days_touched_since(feed: DataFrame, cutoff: _dt.datetime | str) -> DataFrame:
    """Days that received rows at or after ``cutoff``: new rows, all rows, first new arrival."""
    is_new = F.col("fetched_at") >= utc_instant(cutoff)
    return (
        feed.groupBy("load_dt")
        .agg(
            F.count(F.when(is_new, 1)).alias("n_new_rows"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min(F.when(is_new, F.col("fetched_at"))).alias("first_new"),
        )
        .where(F.col("n_new_rows") > 0)
    )


def late_arrivals(feed: DataFrame, grace_days: int = 2) -> DataFrame:
    """Per day: rows, rows arriving ``grace_days`` or more after the day's start, longest delay in hours."""
    start = day_start("load_dt")
    delay = F.unix_micros(F.col("fetched_at")) - F.unix_micros(start)
    late = delay >= F.lit(grace_days * 24 * _MICROS_PER_HOUR)
    return feed.groupBy("load_dt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        (F.max(delay) / F.lit(float(_MICROS_PER_HOUR))).alias("max_delay_hours"),
    )


def arrivals_by_day_key(feed: DataFrame) -> DataFrame:
    """Rows and distinct target days per UTC arrival day (yyyyMMdd)."""
    return feed.groupBy(day_key("fetched_at").alias("day_key")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("load_dt").alias("n_load_days"),
    )


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Groups of identical feed rows delivered two or more times.

    Rows equal in request id and position are identical in every column, so
    those two (with the day and area they determine) identify a group.
    """
    return (
        feed.groupBy("request_id", "load_dt", "areaCd", "rnum")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def malformed_profile(feed: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per day and measure: NULL, empty, malformed and usable text values.

    One aggregation per day computes all counts side by side; only the small
    per-day result is turned into one row per measure.
    """
    aggs = []
    for m in measures:
        cls = classify_text(m)
        for kind in ("null", "empty", "bad", "ok"):
            aggs.append(F.count(F.when(cls == kind, 1)).alias(f"{m}__{kind}"))
    wide = feed.groupBy("load_dt").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                *[F.col(f"{m}__{k}").alias(f"n_{k}") for k in ("null", "empty", "bad", "ok")],
            )
            for m in measures
        ]
    )
    return wide.select("load_dt", F.inline(rows))


def revised_lists(feed: DataFrame) -> DataFrame:
    """Lists (day, area, both labels; NULL equal) delivered under two or more requests."""
    return (
        feed.groupBy(*LIST_KEYS)
        .agg(
            F.countDistinct("request_id").alias("n_requests"),
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_requests") >= 2)
    )


def dropped_by_merge(feed: DataFrame, spec: BoxOfficeSpec = DEFAULT_SPEC) -> DataFrame:
    """Per day: rows the merge drops (both labels set) and rows it emits twice (NULL key, no label)."""
    a, b = spec.dims
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    doubled = F.col("movieCd").isNull() & F.col(a).isNull() & F.col(b).isNull()
    return feed.groupBy("load_dt").agg(
        F.count(F.when(both, 1)).alias("n_both_labels"),
        F.count(F.when(doubled, 1)).alias("n_null_key_doubled"),
    )


def fanout_keys(feed: DataFrame, spec: BoxOfficeSpec = DEFAULT_SPEC) -> DataFrame:
    """Movie keys with ``a`` left and ``b`` right rows where the merge emits ``a × b > 1`` rows."""
    a, b = spec.dims
    counts = (
        feed.where(F.col("movieCd").isNotNull())
        .groupBy("load_dt", "areaCd", "movieCd")
        .agg(
            F.count(F.when(F.col(b).isNull(), 1)).alias("n_left"),
            F.count(F.when(F.col(a).isNull(), 1)).alias("n_right"),
        )
    )
    return (
        counts.where((F.col("n_left") >= 1) & (F.col("n_right") >= 1) & (F.col("n_left") * F.col("n_right") > 1))
        .withColumn("merged_rows", F.col("n_left") * F.col("n_right"))
    )


QUARANTINE_REASONS: tuple[str, ...] = ("no_key", "both_labels", "no_label", "bad_label")


def merge_check_reasons(spec: BoxOfficeSpec = DEFAULT_SPEC) -> Column:
    """Array of the merge checks a row fails (empty when it passes them all)."""
    a, b = spec.dims
    code = F.trim(F.col("movieCd"))
    no_key = F.col("movieCd").isNull() | (code == "")
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    none = F.col(a).isNull() & F.col(b).isNull()
    bad = (F.col(a).isNotNull() & ~F.col(a).isin("Y", "N")) | (F.col(b).isNotNull() & ~F.col(b).isin("K", "F"))
    checks = [(no_key, "no_key"), (both, "both_labels"), (none, "no_label"), (bad, "bad_label")]
    return F.filter(F.array(*[F.when(c, F.lit(name)) for c, name in checks]), lambda x: x.isNotNull())


def quarantine_rows(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per feed row and failed merge check, with ``reason``."""
    return feed.select(*columns, F.explode(merge_check_reasons()).alias("reason"))


def clean_rows(feed: DataFrame) -> DataFrame:
    """Feed rows that pass every merge check."""
    return feed.where(F.size(merge_check_reasons()) == 0)


def rank_list_integrity(feed: DataFrame) -> DataFrame:
    """Per delivery: distinct positions, and whether they are exactly 1..n with ranks in 1..n.

    Each delivery's rows are sorted by position, so that distinct ones are
    counted by comparing neighbours and only one state per delivery is kept.
    """
    rows = spread(feed.select("request_id", "rnum", "rank"), "request_id").select(
        "request_id", "rnum", parse_number("rnum", VALUE_TYPE).alias("_pos"), parse_number("rank", VALUE_TYPE).alias("_rank")
    )
    by_position = Window.partitionBy("request_id").orderBy("_pos", "rnum")
    pos, rank = F.col("_pos"), F.col("_rank")
    new = {c: ~F.lag(c).over(by_position).eqNullSafe(F.col(c)) for c in ("rnum", "_pos")}
    agg = rows.withColumns({"_new_rnum": new["rnum"], "_new_pos": new["_pos"]}).groupBy("request_id").agg(
        F.count(F.when(F.col("_new_rnum"), F.col("rnum"))).alias("n_rows"),
        F.count(F.when(F.col("_new_pos"), pos)).alias("_n_pos"),
        F.min(pos).alias("_min_pos"),
        F.max(pos).alias("_max_pos"),
        F.bool_and(pos.isNotNull() & (pos == F.floor(pos))).alias("_pos_whole"),
        F.bool_and(rank.isNotNull()).alias("_rank_set"),
        F.min(rank).alias("_min_rank"),
        F.max(rank).alias("_max_rank"),
    )
    n = F.col("n_rows")
    ok = (
        F.col("_pos_whole")
        & (F.col("_n_pos") == n)
        & (F.col("_min_pos") == 1)
        & (F.col("_max_pos") == n)
        & F.col("_rank_set")
        & (F.col("_min_rank") >= 1)
        & (F.col("_max_rank") <= n)
    )
    return agg.select("request_id", "n_rows", F.coalesce(ok, F.lit(False)).alias("ok"))


def _concordant_pairs(rank: np.ndarray, value: np.ndarray) -> int:
    """Pairs (i, j) with rank[i] < rank[j] and value[i] < value[j], in O(n log n).

    Rows are visited by increasing rank; a Fenwick tree over the value order
    holds the rows of strictly smaller rank already seen.
    """
    n = len(rank)
    if n < 2:
        return 0
    levels = np.unique(value)
    pos = np.searchsorted(levels, value) + 1  # 1-based value position
    tree = np.zeros(len(levels) + 1, dtype=np.int64)
    order = np.argsort(rank, kind="stable")
    r_sorted = rank[order]
    total = 0
    i = 0
    while i < n:
        j = i
        while j < n and r_sorted[j] == r_sorted[i]:
            j += 1
        block = order[i:j]
        for k in block:  # query before inserting rows of equal rank
            p = pos[k] - 1
            while p > 0:
                total += tree[p]
                p -= p & -p
        for k in block:
            p = pos[k]
            while p <= len(levels):
                tree[p] += 1
                p += p & -p
        i = j
    return int(total)


_DENSE_LIMIT = 128  # lists up to this size are counted with one vectorised comparison


def _pairs_in_batch(pdf: pd.DataFrame) -> pd.DataFrame:
    """Concordant pairs for every delivery in ``pdf`` (rows of whole deliveries, sorted by request)."""
    ids = pdf["request_id"].to_numpy()
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    sizes = np.diff(np.r_[starts, len(ids)])
    rank = pdf["rank"].to_numpy(dtype=float)
    audi = pdf["audi"].to_numpy(dtype=float)
    out = np.zeros(len(starts), dtype=np.int64)
    small = sizes <= _DENSE_LIMIT
    if small.any():
        width = int(sizes[small].max())
        g_idx = np.repeat(np.arange(len(starts)), sizes)
        col = np.arange(len(ids)) - np.repeat(starts, sizes)
        keep = small[g_idx]
        rank_m = np.full((len(starts), width), np.nan)
        audi_m = np.full((len(starts), width), np.nan)
        rank_m[g_idx[keep], col[keep]] = rank[keep]
        audi_m[g_idx[keep], col[keep]] = audi[keep]
        # Chunk the lists so the boolean cube stays small.
        step = max(1, 4_000_000 // (width * width))
        for lo in range(0, len(starts), step):
            r = rank_m[lo:lo + step]
            a = audi_m[lo:lo + step]
            cube = (r[:, :, None] < r[:, None, :]) & (a[:, :, None] < a[:, None, :])
            out[lo:lo + step] = np.where(small[lo:lo + step], cube.sum(axis=(1, 2)), 0)
    for k in np.flatnonzero(~small):
        s0, n = starts[k], sizes[k]
        r, a = rank[s0:s0 + n], audi[s0:s0 + n]
        ok = ~(np.isnan(r) | np.isnan(a))
        out[k] = _concordant_pairs(r[ok], a[ok])
    return pd.DataFrame({"request_id": ids[starts], "n_pairs": out})


def _count_partition(batches):
    # Batches follow the sort order; a delivery cut by a batch boundary is
    # carried into the next batch so it is counted whole.
    carry = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = pdf["request_id"].iloc[-1]
        tail = (pdf["request_id"] == last).to_numpy()
        carry = pdf[tail]
        done = pdf[~tail]
        if len(done):
            yield _pairs_in_batch(done.reset_index(drop=True))
    if carry is not None and len(carry):
        yield _pairs_in_batch(carry.reset_index(drop=True))


def rank_order_pairs(feed: DataFrame) -> DataFrame:
    """Per delivery: pairs ranked better yet with a smaller audience, and ``ok`` when there are none.

    Copies are removed first by a hash aggregation on (request, position)
    that combines map-side, so each delivery is at most one page of the list
    the request asked for.  Deliveries are then hash-partitioned by request
    and sorted, and Arrow batches of whole deliveries are counted with numpy:
    lists up to 128 rows by one vectorised comparison, longer ones by an
    O(n log n) Fenwick tree.  No pairs are materialised as rows.
    """
    rows = feed.groupBy("request_id", "rnum").agg(
        F.max(parse_number("rank")).cast("double").alias("rank"),
        F.max(parse_number("audiCnt")).cast("double").alias("audi"),
    )
    ordered = rows.select("request_id", "rank", "audi").repartition("request_id").sortWithinPartitions("request_id")
    counted = ordered.mapInPandas(_count_partition, schema="request_id long, n_pairs long")
    return counted.select("request_id", "n_pairs", (F.col("n_pairs") == 0).alias("ok"))


def request_latency(fetch_log: DataFrame, slow_ms: int = 2000) -> DataFrame:
    """Per target day: requests, mean and max latency in ms, requests at or above ``slow_ms``."""
    micros = F.unix_micros(F.col("responded_at")) - F.unix_micros(F.col("requested_at"))
    return fetch_log.groupBy("load_dt").agg(
        F.count(F.lit(1)).alias("n_requests"),
        (F.sum(micros) / F.count(F.lit(1)) / F.lit(1000.0)).alias("mean_ms"),
        (F.max(micros) / F.lit(1000.0)).alias("max_ms"),
        F.count(F.when(micros >= F.lit(slow_ms * 1000), 1)).alias("n_slow"),
    )


def fetch_row_reconcile(fetch_log: DataFrame, feed: DataFrame) -> DataFrame:
    """Per non-failed request: claimed rows against distinct delivered positions."""
    delivered = feed.groupBy("request_id").agg(F.countDistinct("rnum").alias("delivered"))
    reqs = fetch_log.where(F.col("result_code") != "ERROR").select(
        "request_id", "load_dt", "areaCd", F.col("reported_rows").alias("reported")
    )
    out = reqs.join(delivered, "request_id", "left").withColumn(
        "delivered", F.coalesce(F.col("delivered"), F.lit(0)).cast("bigint")
    )
    status = (
        F.when(F.col("reported").isNull(), "unknown")
        .when(F.col("delivered") == F.col("reported"), "match")
        .when(F.col("delivered") < F.col("reported"), "short")
        .otherwise("over")
    )
    return out.select("request_id", "load_dt", "areaCd", "reported", "delivered", status.alias("status"))


def failed_requests_by_area(fetch_log: DataFrame) -> DataFrame:
    """Per area: requests, errors, empty answers, error rate and days on which every request failed."""
    is_error = F.col("result_code") == "ERROR"
    per_day = fetch_log.groupBy("areaCd", "load_dt").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(is_error, 1)).alias("e"),
        F.count(F.when(F.col("result_code") == "EMPTY", 1)).alias("m"),
    )
    return per_day.groupBy("areaCd").agg(
        F.sum("n").alias("n_requests"),
        F.sum("e").alias("n_error"),
        F.sum("m").alias("n_empty"),
        (F.sum("e") / F.sum("n")).cast("double").alias("error_rate"),
        F.count(F.when(F.col("e") == F.col("n"), 1)).alias("n_dark_days"),
    )


def feed_completeness(feed: DataFrame, areas: DataFrame, start: int, end: int) -> DataFrame:
    """Every area × day of ``start..end``: which filtered lists arrived, and the row count.

    The calendar is generated per area row (``sequence`` + ``explode``), not
    by joining two tables without a key.
    """
    days = F.sequence(key_to_date(F.lit(start)), key_to_date(F.lit(end)))
    calendar = areas.select(
        "areaCd", F.explode(days).alias("_d")
    ).select("areaCd", (F.year("_d") * 10000 + F.month("_d") * 100 + F.dayofmonth("_d")).cast("int").alias("load_dt"))
    y, n = F.col("multiMovieYn"), F.col("repNationCd")
    flags = (
        feed.where(F.col("load_dt").between(start, end))
        .groupBy("areaCd", "load_dt")
        .agg(
            F.bool_or((y == "Y") & n.isNull()).alias("has_y"),
            F.bool_or((y == "N") & n.isNull()).alias("has_n"),
            F.bool_or((n == "K") & y.isNull()).alias("has_k"),
            F.bool_or((n == "F") & y.isNull()).alias("has_f"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    out = calendar.join(flags, ["areaCd", "load_dt"], "left")
    f = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("has_y", "has_n", "has_k", "has_f")]
    out = out.select("areaCd", "load_dt", *f, F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))
    return out.withColumn(
        "complete", F.col("has_y") & F.col("has_n") & F.col("has_k") & F.col("has_f")
    ).select("areaCd", "load_dt", "has_y", "has_n", "has_k", "has_f", "complete", "n_rows")


def coverage_gaps(feed: DataFrame, areas: DataFrame, start: int, end: int) -> DataFrame:
    """Per area, each run of consecutive calendar days in ``start..end`` without any feed row.

    Gaps and islands: days without rows are numbered within their area, and
    a day's number minus its calendar position is constant along a run.  The
    window is per area over at most the calendar's days.
    """
    from pyspark.sql import Window

    days = F.sequence(key_to_date(F.lit(start)), key_to_date(F.lit(end)))
    calendar = areas.select("areaCd", F.explode(days).alias("day"))
    seen = (
        feed.where(F.col("load_dt").between(start, end))
        .select("areaCd", key_to_date(F.col("load_dt")).alias("day"))
        .distinct()
    )
    empty = calendar.join(seen, ["areaCd", "day"], "left_anti")
    w = Window.partitionBy("areaCd").orderBy("day")
    runs = empty.withColumn("_run", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    return runs.groupBy("areaCd", "_run").agg(
        F.min("day").alias("gap_start"), F.max("day").alias("gap_end"), F.count(F.lit(1)).alias("n_days")
    ).drop("_run")


def refetch_plan(fetch_log: DataFrame, feed: DataFrame, areas: DataFrame, start: int, end: int) -> DataFrame:
    """The ranked lists of every area and day of ``start..end`` that no request has delivered in full.

    An answer without rows fulfils a list if it says so; any other must
    deliver at least the positions it claims, and at least one.
    """
    delivered = feed.groupBy("request_id").agg(F.countDistinct("rnum").alias("_n"))
    ok = F.coalesce(F.col("result_code") == "OK", F.lit(False))
    full = F.coalesce((F.col("_n") >= 1) & (F.col("_n") >= F.coalesce("reported_rows", F.lit(0))), F.lit(False))
    asked = fetch_log.join(delivered, "request_id", "left").groupBy(*LIST_KEYS).agg(
        F.count(F.lit(1)).alias("attempts"), F.max("requested_at").alias("last_attempt"), F.max(ok).alias("_ok"),
        F.max((ok & full) | F.coalesce(F.col("result_code") == "EMPTY", F.lit(False))).alias("_done"),
    )
    day = F.explode(F.sequence(key_to_date(F.lit(start)), key_to_date(F.lit(end))))
    filters = F.array(*[
        F.struct(F.lit(m).cast("string").alias("multiMovieYn"), F.lit(n).cast("string").alias("repNationCd"))
        for m, n in (("Y", None), ("N", None), (None, "K"), (None, "F"))
    ])
    needed = areas.select("areaCd").union(fetch_log.select("areaCd")).distinct().select("areaCd", day.alias("_d")).select(
        F.date_format("_d", "yyyyMMdd").cast("int").alias("load_dt"), "areaCd", F.inline(filters)
    )
    cond = F.lit(True)
    for k in LIST_KEYS:
        cond = cond & needed[k].eqNullSafe(asked[k])
    reason = F.when(F.col("_ok"), "short").when(F.col("attempts") > 0, "failed").otherwise("never_asked")
    return needed.join(asked, cond, "left").where(~F.coalesce("_done", F.lit(False))).select(
        *[needed[k] for k in LIST_KEYS], reason.alias("reason"), F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        "last_attempt",
    )


def audience_anomalies(area_days: DataFrame, limit: float = 6.0) -> DataFrame:
    """Area-days whose ``audience`` is far from what the area and the day suggest.

    Expected is the area's median over its days, scaled by how the day went
    in all areas.  The departure is the logarithm of audience over expected,
    in units of the median departure of all area-days; from ``limit`` units on
    a row is returned.  Rows without a positive audience are left out.
    """
    rows = area_days.where(F.col("audience") > 0).select("load_dt", "areaCd", "audience", F.ln("audience").alias("_log"))
    areas = rows.groupBy("areaCd").agg(F.median("_log").alias("_area"))
    rows = rows.join(areas, "areaCd").withColumn("_rest", F.col("_log") - F.col("_area"))
    days = rows.groupBy("load_dt").agg(F.percentile_approx("_rest", 0.5, 10_000).alias("_day"))
    rows = rows.join(days, "load_dt").withColumn("_off", F.col("_rest") - F.col("_day"))
    usual = rows.agg(F.percentile_approx(F.abs("_off"), 0.5, 10_000)).first()[0] or 0.0  # one number
    departure = F.col("_off") / F.lit(max(usual, 0.01))
    return rows.where(F.abs(departure) >= limit).select(
        "load_dt", "areaCd", "audience", F.exp(F.col("_area") + F.col("_day")).alias("expected"), departure.alias("departure")
    )
