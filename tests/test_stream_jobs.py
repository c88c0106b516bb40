import pytest

from dayroll.jobs import streams as st
from tests.oracle import check

CASES = [
    (st.incremental_refresh_stream, st.INCREMENTAL_REFRESH_STREAM_SQL),
    (st.stream_distinct_rows, st.STREAM_DISTINCT_ROWS_SQL),
    (st.stream_late_rows, st.STREAM_LATE_ROWS_SQL),
    (st.stream_hourly_arrivals, st.STREAM_HOURLY_ARRIVALS_SQL),
    (st.stream_request_monitor, st.STREAM_REQUEST_MONITOR_SQL),
    (st.stream_latest_lists, st.STREAM_LATEST_LISTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    check(job(spark, base), base, sql)
