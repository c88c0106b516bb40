import pytest

from dayroll.jobs import movies as mv
from tests.oracle import check

CASES = [
    (mv.clean_movie_day_facts, mv.CLEAN_MOVIE_DAY_FACTS_SQL),
    (mv.running_national_audience, mv.RUNNING_NATIONAL_AUDIENCE_SQL),
    (mv.rolling_7day_audience, mv.ROLLING_7DAY_AUDIENCE_SQL),
    (mv.movie_peak_day, mv.MOVIE_PEAK_DAY_SQL),
    (mv.daily_top10_national, mv.DAILY_TOP10_NATIONAL_SQL),
    (mv.weekly_sales_by_movie, mv.WEEKLY_SALES_BY_MOVIE_SQL),
    (mv.weekday_profile, mv.WEEKDAY_PROFILE_SQL),
    (mv.area_concentration, mv.AREA_CONCENTRATION_SQL),
    (mv.audience_per_show, mv.AUDIENCE_PER_SHOW_SQL),
    (mv.accumulated_consistency, mv.ACCUMULATED_CONSISTENCY_SQL),
    (mv.movie_run_span, mv.MOVIE_RUN_SPAN_SQL),
    (mv.new_entries_per_day, mv.NEW_ENTRIES_PER_DAY_SQL),
    (mv.rank_volatility, mv.RANK_VOLATILITY_SQL),
    (mv.opening_week_audience, mv.OPENING_WEEK_AUDIENCE_SQL),
    (mv.sales_by_genre, mv.SALES_BY_GENRE_SQL),
    (mv.sales_by_province, mv.SALES_BY_PROVINCE_SQL),
    (mv.nation_share_per_day, mv.NATION_SHARE_PER_DAY_SQL),
    (mv.orphan_movie_codes, mv.ORPHAN_MOVIE_CODES_SQL),
    (mv.label_conflicts, mv.LABEL_CONFLICTS_SQL),
    (mv.merged_with_movie_info, mv.MERGED_WITH_MOVIE_INFO_SQL),
    (mv.label_drift_by_movie, mv.LABEL_DRIFT_BY_MOVIE_SQL),
    (mv.label_sales_drivers, mv.LABEL_SALES_DRIVERS_SQL),
    (mv.release_cohort_curves, mv.RELEASE_COHORT_CURVES_SQL),
    (mv.area_share_shift, mv.AREA_SHARE_SHIFT_SQL),
    (mv.recover_unlisted_days, mv.RECOVER_UNLISTED_DAYS_SQL),
    (mv.sales_known_by_delay, mv.SALES_KNOWN_BY_DELAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    check(job(spark, base), base, sql)
