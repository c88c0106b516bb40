import pytest

from dayroll.jobs import blocks
from tests.oracle import check

NAMES = [
    "scan_day", "scan_partitioned", "write_partitioned", "write_summary", "append_partitioned",
    "sql_over_views", "filter_multi_feed", "filter_nation_feed", "full_outer_join", "coalesce_columns",
    "nvl", "stamp_load_dt", "sum_measures", "day_key",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, where):
    base = request.getfixturevalue(where)
    df = getattr(blocks, name)(spark, base)
    check(df, base, getattr(blocks, f"{name.upper()}_SQL"))
