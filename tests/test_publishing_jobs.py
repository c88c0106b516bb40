import pytest

from dayroll.jobs import feed_checks as fc
from dayroll.jobs import movies as mv
from dayroll.jobs import publishing as pl
from tests.oracle import check

CASES = [
    (pl.stage_day, pl.STAGE_DAY_SQL),
    (pl.run_day, pl.RUN_DAY_SQL),
    (pl.backfill_range, pl.BACKFILL_RANGE_SQL),
    (pl.catch_up_days, pl.CATCH_UP_DAYS_SQL),
    (pl.replace_days, pl.REPLACE_DAYS_SQL),
    (pl.append_day_rerun, pl.APPEND_DAY_RERUN_SQL),
    (pl.latest_list_snapshot, mv.LATEST_LIST_SNAPSHOT_SQL),
    (pl.merge_latest_feeds, pl.MERGE_LATEST_FEEDS_SQL),
    (pl.upsert_merged_by_key, pl.UPSERT_MERGED_BY_KEY_SQL),
    (pl.changed_rows_since_publish, pl.CHANGED_ROWS_SINCE_PUBLISH_SQL),
    (pl.stale_label_rows, pl.STALE_LABEL_ROWS_SQL),
    (pl.append_summaries_rerun, pl.APPEND_SUMMARIES_RERUN_SQL),
    (pl.refetch_plan, fc.REFETCH_PLAN_SQL),
    (pl.refetch_fanout_share, pl.REFETCH_FANOUT_SHARE_SQL),
    (pl.summarize_published, pl.SUMMARIZE_PUBLISHED_SQL),
    (pl.undo_publication, pl.UNDO_PUBLICATION_SQL),
    (pl.publish_label_directories, pl.PUBLISH_LABEL_DIRECTORIES_SQL),
    (pl.merge_repaired_feed, pl.MERGE_REPAIRED_FEED_SQL),
    (pl.relabel_published, pl.RELABEL_PUBLISHED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    check(job(spark, base), base, sql)
