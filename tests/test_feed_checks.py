import numpy as np
import pytest

from dayroll.jobs import feed_checks as fc
import pandas as pd

from dayroll.operators.quality import _concordant_pairs, _count_partition
from tests.oracle import check

CASES = [
    (fc.days_touched_since, fc.DAYS_TOUCHED_SINCE_SQL),
    (fc.late_arrivals_by_day, fc.LATE_ARRIVALS_BY_DAY_SQL),
    (fc.arrivals_by_day_key, fc.ARRIVALS_BY_DAY_KEY_SQL),
    (fc.duplicate_deliveries, fc.DUPLICATE_DELIVERIES_SQL),
    (fc.malformed_measures, fc.MALFORMED_MEASURES_SQL),
    (fc.revised_lists, fc.REVISED_LISTS_SQL),
    (fc.dropped_by_merge, fc.DROPPED_BY_MERGE_SQL),
    (fc.fanout_keys, fc.FANOUT_KEYS_SQL),
    (fc.rank_list_integrity, fc.RANK_LIST_INTEGRITY_SQL),
    (fc.rank_order_check, fc.RANK_ORDER_CHECK_SQL),
    (fc.request_latency_by_day, fc.REQUEST_LATENCY_BY_DAY_SQL),
    (fc.fetch_row_reconcile, fc.FETCH_ROW_RECONCILE_SQL),
    (fc.failed_requests_by_area, fc.FAILED_REQUESTS_BY_AREA_SQL),
    (fc.feed_completeness, fc.FEED_COMPLETENESS_SQL),
    (fc.quarantine_unmergeable_rows, fc.QUARANTINE_UNMERGEABLE_ROWS_SQL),
    (fc.coerce_measures, fc.COERCE_MEASURES_SQL),
    (fc.province_completeness, fc.PROVINCE_COMPLETENESS_SQL),
    (fc.area_coverage_gaps, fc.AREA_COVERAGE_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    check(job(spark, base), base, sql)


def test_concordant_pairs_matches_brute_force():
    rng = np.random.default_rng(7)
    for n in [0, 1, 2, 5, 17, 60]:
        rank = rng.integers(1, 6, n).astype(float)
        value = rng.integers(0, 8, n).astype(float)
        brute = sum(
            1 for i in range(n) for j in range(n) if rank[i] < rank[j] and value[i] < value[j]
        )
        assert _concordant_pairs(rank, value) == brute


def test_batched_pair_counts_match_brute_force():
    rng = np.random.default_rng(11)
    frames, expected = [], {}
    for rid, n in enumerate([1, 3, 10, 0, 200, 7]):
        rank = rng.integers(1, 12, n).astype(float)
        audi = rng.integers(0, 30, n).astype(float)
        if n > 2:
            audi[0] = np.nan  # an unparsable audience is left out
        frames.append(pd.DataFrame({"request_id": rid, "rank": rank, "audi": audi}))
        expected[rid] = sum(
            1 for i in range(n) for j in range(n)
            if rank[i] < rank[j] and audi[i] < audi[j]
        )
    data = pd.concat(frames, ignore_index=True)
    batches = [data.iloc[i:i + 37] for i in range(0, len(data), 37)]  # cut deliveries across batches
    got = pd.concat(list(_count_partition(iter(batches))))
    assert dict(zip(got.request_id, got.n_pairs)) == {k: v for k, v in expected.items() if k != 3}


def test_coverage_gaps_group_consecutive_days(spark):
    import datetime as dt

    from dayroll.operators.quality import coverage_gaps
    from tests.feedmaker import feed_df, row

    feed = feed_df(spark, [row(1, 20240301, "A", "m1", multi="N"), row(2, 20240302, "A", "m1", multi="N"),
                           row(3, 20240305, "A", "m1", multi="N")])
    areas = spark.createDataFrame([("A",), ("B",)], "areaCd string")
    got = {(r.areaCd, r.gap_start, r.gap_end, r.n_days) for r in coverage_gaps(feed, areas, 20240301, 20240306).collect()}
    d = dt.date
    assert got == {("A", d(2024, 3, 3), d(2024, 3, 4), 2), ("A", d(2024, 3, 6), d(2024, 3, 6), 1),
                   ("B", d(2024, 3, 1), d(2024, 3, 6), 6)}
