import pytest

from dayroll.jobs import merged
from tests.oracle import check

CASES = [
    (merged.merge_feeds, merged.MERGED_ROWS),
    (merged.summarize_by_multi, merged.SUMMARY_BY_MULTI_SQL),
    (merged.summarize_by_nation, merged.SUMMARY_BY_NATION_SQL),
    (merged.label_summaries_one_pass, merged.LABEL_SUMMARIES_SQL),
    (merged.summarize_by_area_nation, merged.SUMMARY_BY_AREA_NATION_SQL),
    (merged.label_pair_totals, merged.LABEL_PAIR_TOTALS_SQL),
    (merged.summary_totals_agree, merged.SUMMARY_TOTALS_AGREE_SQL),
    (merged.leading_multi_label, merged.LEADING_MULTI_LABEL_SQL),
    (merged.leading_nation_label, merged.LEADING_NATION_LABEL_SQL),
    (merged.merge_match_stats, merged.MERGE_MATCH_STATS_SQL),
    (merged.preview_summaries, merged.PREVIEW_SUMMARIES_SQL),
    (merged.leading_segment, merged.LEADING_SEGMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    check(job(spark, base), base, sql)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_preview_is_ordered_prefix(spark, request, where):
    base = request.getfixturevalue(where)
    check(merged.preview_merged(spark, base), base, merged.PREVIEW_MERGED_SQL, ordered=True)
