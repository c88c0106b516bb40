"""Movie-level reports from movie-day values, with the movie master and the area table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from dayroll.jobs.common import feed, fresh_layout, table
from dayroll.jobs.sql import MERGED_ROWS_SQL, latest_value, movie_day_sql, parsed
from dayroll.operators import analytics, master, totals
from dayroll.operators.latest import FACT_MEASURES, latest_list_snapshot, movie_day_facts, spread
from dayroll.operators.merge import merge_feeds
from dayroll.plans.daily import computed
from dayroll.plans.lasting import publish_facts

OPENING_FIRST, OPENING_LAST = _dt.date(2024, 3, 4), _dt.date(2024, 4, 8)


def clean_movie_day_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One typed fact row per day, area and movie, each measure its latest usable value; written by day."""
    return publish_facts(spark, feed(spark, sf_dir), fresh_layout(spark, "facts"))


def complete_movie_master(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The movie master with the films and values that only the feed has, stored as a table."""
    full = master.complete_master(table(spark, sf_dir, "movie_info"), feed(spark, sf_dir))
    return computed(spark, full)


def release_cohort_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean national audience by days since opening for the films of each opening week."""
    return master.cohort_curves(feed(spark, sf_dir), table(spark, sf_dir, "movie_info"))


def label_sales_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each label's daily sales as films × showings per film × audience per showing × sales per viewer."""
    return master.sales_drivers(movie_day_facts(feed(spark, sf_dir)), table(spark, sf_dir, "movie_info"))


def running_national_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each movie's national audience per day and its running total."""
    return analytics.running_total(analytics.national(feed(spark, sf_dir), "audiCnt"))


def rolling_7day_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each movie's national audience per day and its trailing seven-day total."""
    return analytics.trailing_total(analytics.national(feed(spark, sf_dir), "audiCnt"), 7)


def movie_peak_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each movie's best day by national audience, and its total audience."""
    return analytics.peak_day(analytics.national(feed(spark, sf_dir), "audiCnt"))


def daily_top10_national(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day, the ten movies with the largest national audience."""
    return analytics.top_per_day(analytics.national(feed(spark, sf_dir), "audiCnt"), 10)


def weekly_sales_by_movie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each movie's sales per calendar week (Monday start) across all areas."""
    return analytics.weekly_by_movie(feed(spark, sf_dir), "salesAmt")


def weekday_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean national daily audience per ISO weekday."""
    return analytics.weekday_profile(feed(spark, sf_dir))


def area_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per area and day: how concentrated sales are on the leading movie."""
    return analytics.concentration(feed(spark, sf_dir), "salesAmt")


def audience_per_show(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each movie's audience per showing over its run."""
    return analytics.per_show(feed(spark, sf_dir))


def accumulated_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Area-movie-days whose running sales total does not grow by the day's sales."""
    return analytics.accumulation_breaks(feed(spark, sf_dir))


def movie_run_span(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each movie's run in the feed: first and last day, days listed, reach across areas."""
    return analytics.run_span(feed(spark, sf_dir))


def new_entries_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movies newly entering each kind of ranked list per day."""
    return analytics.new_entries(feed(spark, sf_dir))


def rank_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much each movie's rank moves within each area's list over the days it is listed."""
    return analytics.rank_volatility(latest_list_snapshot(spread(feed(spark, sf_dir), "load_dt", "areaCd")))


def opening_week_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """National audience of each film in its first seven days from opening."""
    return master.opening_week(feed(spark, sf_dir), table(spark, sf_dir, "movie_info"), OPENING_FIRST, OPENING_LAST)


def sales_by_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total sales per genre, each movie credited fully to each of its genres."""
    return master.sales_by_genre(feed(spark, sf_dir), table(spark, sf_dir, "movie_info"))


def sales_by_province(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales per province and day, areas rolled up to their province."""
    return master.sales_by_province(feed(spark, sf_dir), table(spark, sf_dir, "areas"))


def nation_share_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each day's sales split by the master's nation label."""
    return master.nation_share(feed(spark, sf_dir), table(spark, sf_dir, "movie_info"))


def orphan_movie_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed movie codes the movie master does not know."""
    return master.orphan_codes(feed(spark, sf_dir), table(spark, sf_dir, "movie_info"))


def label_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed labels that disagree with the movie master."""
    return master.label_conflicts(feed(spark, sf_dir), table(spark, sf_dir, "movie_info"))


def merged_with_movie_info(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merged rows enriched with the movie master's titles, genres, nations and labels."""
    return master.enrich_merged(merge_feeds(feed(spark, sf_dir)), table(spark, sf_dir, "movie_info"))


def label_drift_by_movie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days on which a movie's feed labels changed from its previous listed day."""
    return master.label_drift(feed(spark, sf_dir))


def area_share_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per area and week, each movie's share of the area's sales and its change from the week before."""
    return analytics.weekly_share_shift(feed(spark, sf_dir), "salesAmt")


def recover_unlisted_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales and audience of the days on which a film was in no list of an area, from its running totals around them."""
    return totals.unlisted_days(feed(spark, sf_dir))


def sales_known_by_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each day's known sales grew with every arrival day, to decide how long to wait before a day is final."""
    return totals.known_by_arrival(feed(spark, sf_dir))


# ------------------------------------------------------------------ reference SQL

_DAY = "CAST(strptime(CAST(load_dt AS VARCHAR), '%Y%m%d') AS DATE)"
_AUDIENCE_DAYS = movie_day_sql({"v": "audiCnt"}, dtype="DECIMAL(28,6)")
_SALES_DAYS = movie_day_sql({"v": "salesAmt"}, dtype="DECIMAL(28,6)")
_NATIONAL = f"SELECT movieCd, load_dt, SUM(v) AS value FROM ({_AUDIENCE_DAYS}) WHERE v IS NOT NULL GROUP BY 1, 2"

CLEAN_MOVIE_DAY_FACTS_SQL = movie_day_sql({m: m for m in FACT_MEASURES})

RUNNING_NATIONAL_AUDIENCE_SQL = (
    "SELECT movieCd, load_dt, CAST(value AS DOUBLE) AS audience, "
    "CAST(SUM(value) OVER (PARTITION BY movieCd ORDER BY load_dt ROWS UNBOUNDED PRECEDING) AS DOUBLE) "
    f"AS running_audience FROM ({_NATIONAL})"
)

ROLLING_7DAY_AUDIENCE_SQL = (
    "SELECT movieCd, load_dt, CAST(value AS DOUBLE) AS audience, "
    f"CAST(SUM(value) OVER (PARTITION BY movieCd ORDER BY {_DAY} "
    "RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DOUBLE) AS audience_7d "
    f"FROM ({_NATIONAL})"
)

MOVIE_PEAK_DAY_SQL = (
    "SELECT movieCd, arg_max(load_dt, (value, -load_dt)) AS peak_day, CAST(MAX(value) AS DOUBLE) AS peak_audience, "
    f"CAST(SUM(value) AS DOUBLE) AS total_audience FROM ({_NATIONAL}) GROUP BY movieCd"
)

DAILY_TOP10_NATIONAL_SQL = (
    "SELECT load_dt, CAST(rn AS INTEGER) AS rank, movieCd, CAST(value AS DOUBLE) AS audience FROM ("
    "SELECT *, row_number() OVER (PARTITION BY load_dt ORDER BY value DESC, movieCd ASC) AS rn "
    f"FROM ({_NATIONAL})) WHERE rn <= 10"
)

WEEKLY_SALES_BY_MOVIE_SQL = (
    f"SELECT CAST(date_trunc('week', {_DAY}) AS DATE) AS week_start, movieCd, CAST(SUM(v) AS DOUBLE) AS sales, "
    "COUNT(DISTINCT load_dt) FILTER (WHERE v IS NOT NULL) AS days, "
    f"COUNT(DISTINCT areaCd) FILTER (WHERE v IS NOT NULL) AS areas FROM ({_SALES_DAYS}) GROUP BY 1, 2"
)

WEEKDAY_PROFILE_SQL = (
    f"SELECT CAST(isodow({_DAY}) AS INTEGER) AS weekday, COUNT(*) AS days, CAST(AVG(total) AS DOUBLE) AS avg_audience "
    f"FROM (SELECT load_dt, SUM(v) AS total FROM ({_AUDIENCE_DAYS}) GROUP BY load_dt) GROUP BY 1"
)

AREA_CONCENTRATION_SQL = (
    "SELECT load_dt, areaCd, COUNT(DISTINCT movieCd) AS n_movies, "
    "CAST(MAX(v) AS DOUBLE) / CAST(SUM(v) AS DOUBLE) AS top_share, "
    "SUM(CAST(v AS DOUBLE) * CAST(v AS DOUBLE)) / (CAST(SUM(v) AS DOUBLE) * CAST(SUM(v) AS DOUBLE)) AS hhi "
    f"FROM ({_SALES_DAYS}) WHERE v IS NOT NULL GROUP BY 1, 2 HAVING SUM(v) > 0"
)

_A, _S = parsed("audiCnt"), parsed("showCnt")
_PER_SHOW_OK = f"({_A}) IS NOT NULL AND ({_S}) IS NOT NULL AND ({_S}) > 0"
AUDIENCE_PER_SHOW_SQL = (
    "SELECT movieCd, CAST(SUM(a) AS DOUBLE) AS audience, CAST(SUM(s) AS DOUBLE) AS shows, "
    "CAST(SUM(a) AS DOUBLE) / CAST(SUM(s) AS DOUBLE) AS per_show FROM ("
    f"SELECT load_dt, areaCd, trim(movieCd) AS movieCd, {latest_value(_A, _PER_SHOW_OK)} AS a, "
    f"{latest_value(_S, _PER_SHOW_OK)} AS s FROM boxoffice_feed WHERE trim(movieCd) <> '' "
    "GROUP BY load_dt, areaCd, trim(movieCd)) GROUP BY movieCd"
)

_AMT, _ACC = parsed("salesAmt", "DECIMAL(20,2)"), parsed("salesAcc", "DECIMAL(20,2)")
_BOTH = f"({_AMT}) IS NOT NULL AND ({_ACC}) IS NOT NULL"
ACCUMULATED_CONSISTENCY_SQL = (
    f"WITH md AS (SELECT load_dt, {_DAY} AS d, areaCd, trim(movieCd) AS movieCd, "
    f"{latest_value(_AMT, _BOTH)} AS amt, {latest_value(_ACC, _BOTH)} AS acc FROM boxoffice_feed "
    "WHERE trim(movieCd) <> '' GROUP BY load_dt, areaCd, trim(movieCd)), "
    "v AS (SELECT * FROM md WHERE amt IS NOT NULL AND acc IS NOT NULL) "
    "SELECT a.areaCd, a.movieCd, a.load_dt, CAST(a.acc - b.acc - a.amt AS DECIMAL(22,2)) AS diff "
    "FROM v a JOIN v b ON a.areaCd = b.areaCd AND a.movieCd = b.movieCd AND b.d = a.d - INTERVAL 1 DAY "
    "WHERE a.acc - b.acc - a.amt <> 0"
)

MOVIE_RUN_SPAN_SQL = (
    "WITH s AS (SELECT DISTINCT trim(movieCd) AS movieCd, load_dt, areaCd FROM boxoffice_feed "
    "WHERE trim(movieCd) <> ''), pd AS (SELECT movieCd, load_dt, COUNT(*) AS n FROM s GROUP BY 1, 2) "
    "SELECT movieCd, CAST(strptime(CAST(MIN(load_dt) AS VARCHAR), '%Y%m%d') AS DATE) AS first_day, "
    "CAST(strptime(CAST(MAX(load_dt) AS VARCHAR), '%Y%m%d') AS DATE) AS last_day, COUNT(DISTINCT load_dt) AS days_listed, "
    "COUNT(DISTINCT areaCd) AS areas, (SELECT MAX(n) FROM pd WHERE pd.movieCd = s.movieCd) AS max_areas_one_day "
    "FROM s GROUP BY movieCd"
)

NEW_ENTRIES_PER_DAY_SQL = (
    "SELECT load_dt, multiMovieYn, repNationCd, COUNT(DISTINCT (areaCd, trim(movieCd))) AS n_new "
    "FROM boxoffice_feed WHERE rankOldAndNew = 'NEW' AND trim(movieCd) <> '' GROUP BY ALL"
)

LATEST_LIST_SNAPSHOT_SQL = (
    "WITH latest AS (SELECT load_dt, areaCd, multiMovieYn, repNationCd, "
    "arg_max(request_id, (fetched_at, request_id)) AS rid FROM boxoffice_feed GROUP BY ALL) "
    "SELECT DISTINCT f.* FROM boxoffice_feed f JOIN latest l ON f.request_id = l.rid "
    "AND f.load_dt = l.load_dt AND f.areaCd = l.areaCd "
    "AND f.multiMovieYn IS NOT DISTINCT FROM l.multiMovieYn AND f.repNationCd IS NOT DISTINCT FROM l.repNationCd"
)

RANK_VOLATILITY_SQL = (
    f"WITH s AS ({LATEST_LIST_SNAPSHOT_SQL}), "
    f"r AS (SELECT areaCd, multiMovieYn, repNationCd, trim(movieCd) AS movieCd, load_dt, {parsed('rank')} AS rk "
    "FROM s WHERE trim(movieCd) <> ''), "
    "d AS (SELECT areaCd, multiMovieYn, repNationCd, movieCd, load_dt, MIN(rk) AS rk FROM r "
    "WHERE rk IS NOT NULL AND rk = floor(rk) GROUP BY ALL) "
    "SELECT areaCd, multiMovieYn, repNationCd, movieCd, COUNT(*) AS n_days, CAST(MIN(rk) AS INTEGER) AS best_rank, "
    "CAST(MAX(rk) AS INTEGER) AS worst_rank, stddev_pop(CAST(rk AS DOUBLE)) AS rank_stddev FROM d "
    "GROUP BY ALL HAVING COUNT(*) >= 2"
)

_MASTER = "(SELECT trim(movieCd) AS code, * FROM movie_info WHERE trim(movieCd) <> '')"

OPENING_WEEK_AUDIENCE_SQL = (
    f"SELECT m.movieCd, m.openDt, CAST(COALESCE(SUM(n.value), 0) AS DOUBLE) AS week_audience, "
    f"COUNT(n.value) AS days_with_value FROM {_MASTER} m LEFT JOIN "
    f"(SELECT *, {_DAY} AS d FROM ({_NATIONAL})) n ON n.movieCd = m.code "
    "AND n.d BETWEEN m.openDt AND m.openDt + INTERVAL 6 DAY "
    "WHERE m.openDt BETWEEN DATE '2024-03-04' AND DATE '2024-04-08' GROUP BY m.movieCd, m.openDt"
)

SALES_BY_GENRE_SQL = (
    f"WITH pm AS (SELECT movieCd, SUM(v) AS sales FROM ({_SALES_DAYS}) GROUP BY movieCd), "
    f"j AS (SELECT pm.movieCd, pm.sales, unnest(CASE WHEN len(list_distinct(m.genres)) > 0 "
    f"THEN list_distinct(m.genres) ELSE [NULL] END) AS genre FROM pm LEFT JOIN {_MASTER} m ON pm.movieCd = m.code) "
    "SELECT genre, CAST(SUM(sales) AS DOUBLE) AS sales, COUNT(DISTINCT movieCd) AS movies FROM j GROUP BY genre"
)

SALES_BY_PROVINCE_SQL = (
    "SELECT a.upperCd, d.load_dt, CAST(SUM(d.v) AS DOUBLE) AS sales, COUNT(DISTINCT d.movieCd) AS n_movies, "
    f"COUNT(DISTINCT d.areaCd) FILTER (WHERE d.v IS NOT NULL) AS n_areas FROM ({_SALES_DAYS}) d "
    "LEFT JOIN areas a ON d.areaCd = a.areaCd GROUP BY 1, 2"
)

NATION_SHARE_PER_DAY_SQL = (
    f"WITH pm AS (SELECT load_dt, movieCd, SUM(v) AS sales FROM ({_SALES_DAYS}) GROUP BY 1, 2), "
    f"l AS (SELECT pm.load_dt, CASE WHEN m.code IS NULL THEN 'unknown' ELSE m.repNationCd END AS repNationCd, "
    f"SUM(pm.sales) AS sales FROM pm LEFT JOIN {_MASTER} m ON pm.movieCd = m.code GROUP BY 1, 2) "
    "SELECT load_dt, repNationCd, CAST(sales AS DOUBLE) AS sales, "
    "CASE WHEN SUM(sales) OVER (PARTITION BY load_dt) <> 0 "
    "THEN CAST(sales AS DOUBLE) / CAST(SUM(sales) OVER (PARTITION BY load_dt) AS DOUBLE) END AS share FROM l"
)

ORPHAN_MOVIE_CODES_SQL = (
    "SELECT trim(movieCd) AS movieCd, COUNT(*) AS n_rows, MIN(load_dt) AS first_day, MAX(load_dt) AS last_day "
    f"FROM boxoffice_feed WHERE trim(movieCd) <> '' AND trim(movieCd) NOT IN (SELECT code FROM {_MASTER}) "
    "GROUP BY 1"
)

LABEL_CONFLICTS_SQL = (
    "WITH f AS (SELECT trim(movieCd) AS movieCd, 'multi' AS kind, multiMovieYn AS feed_label FROM boxoffice_feed "
    "UNION ALL SELECT trim(movieCd), 'nation', repNationCd FROM boxoffice_feed) "
    "SELECT f.movieCd, f.kind, CASE WHEN f.kind = 'multi' THEN m.multiMovieYn ELSE m.repNationCd END AS master_label, "
    f"f.feed_label, COUNT(*) AS n_rows FROM f JOIN {_MASTER} m ON f.movieCd = m.code "
    "WHERE f.feed_label IS NOT NULL AND f.movieCd <> '' AND f.feed_label IS DISTINCT FROM "
    "(CASE WHEN f.kind = 'multi' THEN m.multiMovieYn ELSE m.repNationCd END) GROUP BY 1, 2, 3, 4"
)

MERGED_WITH_MOVIE_INFO_SQL = (
    f"SELECT g.*, m.movieNmEn, m.genres, m.nations, m.multiMovieYn AS master_multi, m.repNationCd AS master_nation "
    f"FROM ({MERGED_ROWS_SQL}) g LEFT JOIN {_MASTER} m ON trim(g.movieCd) = m.code"
)

LABEL_DRIFT_BY_MOVIE_SQL = (
    "WITH r AS (SELECT trim(movieCd) AS movieCd, load_dt, 'multi' AS kind, multiMovieYn AS label FROM boxoffice_feed "
    "UNION ALL SELECT trim(movieCd), load_dt, 'nation', repNationCd FROM boxoffice_feed), "
    "d AS (SELECT movieCd, kind, load_dt, list_sort(list(DISTINCT label)) AS labels FROM r "
    "WHERE movieCd <> '' AND label IS NOT NULL GROUP BY ALL), "
    "w AS (SELECT movieCd, kind, load_dt, lag(load_dt) OVER (PARTITION BY movieCd, kind ORDER BY load_dt) AS prev_day, "
    "lag(labels) OVER (PARTITION BY movieCd, kind ORDER BY load_dt) AS prev_labels, labels FROM d) "
    "SELECT * FROM w WHERE prev_labels IS NOT NULL AND prev_labels <> labels"
)

AREA_SHARE_SHIFT_SQL = (
    f"WITH w AS (SELECT areaCd, CAST(date_trunc('week', {_DAY}) AS DATE) AS week_start, movieCd, SUM(v) AS sales "
    f"FROM ({_SALES_DAYS}) WHERE v IS NOT NULL GROUP BY 1, 2, 3), "
    "s AS (SELECT *, SUM(sales) OVER (PARTITION BY areaCd, week_start) AS total FROM w), "
    "sh AS (SELECT areaCd, week_start, movieCd, CAST(sales AS DOUBLE) AS sales, "
    "CAST(sales AS DOUBLE) / CAST(total AS DOUBLE) AS share FROM s WHERE total > 0) "
    "SELECT areaCd, week_start, movieCd, sales, share, "
    "CASE WHEN lag(week_start) OVER (PARTITION BY areaCd, movieCd ORDER BY week_start) = week_start - INTERVAL 7 DAY "
    "THEN share - lag(share) OVER (PARTITION BY areaCd, movieCd ORDER BY week_start) END AS share_change FROM sh"
)

LABEL_SALES_DRIVERS_SQL = (
    f"WITH f AS (SELECT f.*, m.multiMovieYn, m.repNationCd FROM ({CLEAN_MOVIE_DAY_FACTS_SQL}) f "
    "LEFT JOIN movie_info m ON m.movieCd = f.movieCd), "
    "d AS (SELECT *, 'multiMovieYn' AS dimension, multiMovieYn AS label FROM f "
    "UNION ALL SELECT *, 'repNationCd', repNationCd FROM f), "
    "g AS (SELECT load_dt, dimension, label, COUNT(DISTINCT movieCd) AS films, CAST(SUM(salesAmt) AS DOUBLE) AS sales, "
    "CAST(SUM(showCnt) AS DOUBLE) AS shows, CAST(SUM(audiCnt) AS DOUBLE) AS audience FROM d GROUP BY ALL) "
    "SELECT *, shows / films AS shows_per_film, audience / NULLIF(shows, 0) AS audience_per_show, "
    "sales / NULLIF(audience, 0) AS sales_per_viewer FROM g"
)
_FEED_OPENING = "CASE WHEN regexp_full_match(trim(openDt), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(openDt) AS DATE) END"
RELEASE_COHORT_CURVES_SQL = (
    f"WITH n AS (SELECT movieCd, load_dt, SUM(v) AS v FROM ({_AUDIENCE_DAYS}) WHERE v IS NOT NULL GROUP BY ALL), "
    "m AS (SELECT trim(movieCd) AS movieCd, MIN(openDt) AS d FROM movie_info GROUP BY 1), "
    f"b AS (SELECT trim(movieCd) AS movieCd, MIN({_FEED_OPENING}) AS d FROM boxoffice_feed GROUP BY 1), "
    "o AS (SELECT n.*, COALESCE(m.d, b.d) AS d FROM n LEFT JOIN m USING (movieCd) LEFT JOIN b USING (movieCd)), "
    "w AS (SELECT *, CAST(date_trunc('week', d) AS DATE) AS opening_week, "
    "CAST(date_diff('day', d, strptime(CAST(load_dt AS VARCHAR), '%Y%m%d')) AS INTEGER) AS days_since_opening FROM o WHERE d IS NOT NULL), "
    "c AS (SELECT opening_week, COUNT(DISTINCT movieCd) AS cohort_films FROM w GROUP BY 1) "
    "SELECT opening_week, days_since_opening, COUNT(*) AS films, CAST(SUM(v) AS DOUBLE) / COUNT(*) AS avg_audience, "
    "ANY_VALUE(cohort_films) AS cohort_films FROM w JOIN c USING (opening_week) GROUP BY 1, 2"
)

def _unlisted_days_sql(measure: str, value: str, total: str) -> str:
    v, t = parsed(value), parsed(total)
    both = f"({v}) IS NOT NULL AND ({t}) IS NOT NULL"
    return (
        f"SELECT '{measure}' AS measure, areaCd, movieCd, CAST(strftime(d1 + INTERVAL 1 DAY, '%Y%m%d') AS INTEGER) AS first_day, "
        "CAST(strftime(d2 - INTERVAL 1 DAY, '%Y%m%d') AS INTEGER) AS last_day, CAST(d2 - d1 - 1 AS INTEGER) AS days, "
        "CAST(t2 - v2 - t1 AS DOUBLE) AS amount FROM (SELECT areaCd, movieCd, d AS d2, v AS v2, t AS t2, "
        "lag(d) OVER w AS d1, lag(t) OVER w AS t1 FROM ("
        f"SELECT areaCd, trim(movieCd) AS movieCd, {_DAY} AS d, {latest_value(v, both)} AS v, {latest_value(t, both)} AS t "
        "FROM boxoffice_feed WHERE trim(movieCd) <> '' GROUP BY ALL) WHERE t IS NOT NULL "
        "WINDOW w AS (PARTITION BY areaCd, movieCd ORDER BY d)) WHERE d2 - d1 > 1"
    )


RECOVER_UNLISTED_DAYS_SQL = " UNION ALL ".join(_unlisted_days_sql(m, *columns) for m, columns in totals.RUNNING_TOTALS.items())

# Every arrival day looks at all rows up to it anew.
_KNOWN_FILMS = (
    "SELECT a.load_dt, a.arrival_day, f.areaCd, trim(f.movieCd) AS code, "
    f"arg_max({_AMT}, (f.fetched_at, f.request_id)) FILTER (WHERE ({_AMT}) IS NOT NULL) AS v, "
    f"arg_max({_AMT}, (f.fetched_at, f.request_id)) FILTER (WHERE ({_AMT}) IS NOT NULL AND CAST(f.fetched_at AS DATE) < a.arrival_day) AS old "
    "FROM a JOIN boxoffice_feed f ON f.load_dt = a.load_dt AND CAST(f.fetched_at AS DATE) <= a.arrival_day "
    "WHERE trim(f.movieCd) <> '' GROUP BY ALL"
)
SALES_KNOWN_BY_DELAY_SQL = (
    "WITH a AS (SELECT DISTINCT load_dt, CAST(fetched_at AS DATE) AS arrival_day FROM boxoffice_feed), "
    f"k AS ({_KNOWN_FILMS}), s AS (SELECT load_dt, arrival_day, COALESCE(SUM(v), 0) AS known, "
    "COALESCE(SUM(v) FILTER (WHERE old IS NULL), 0) AS added, COALESCE(SUM(v - old), 0) AS corrected "
    "FROM a LEFT JOIN k USING (load_dt, arrival_day) GROUP BY ALL) "
    f"SELECT load_dt, arrival_day, CAST(arrival_day - {_DAY} AS INTEGER) AS delay_days, CAST(known AS DOUBLE) AS known_sales, "
    "CAST(added AS DOUBLE) AS added_sales, CAST(corrected AS DOUBLE) AS corrected_sales, CAST(known AS DOUBLE) / "
    "NULLIF(CAST(arg_max(known, arrival_day) OVER (PARTITION BY load_dt) AS DOUBLE), 0) AS final_share FROM s"
)
