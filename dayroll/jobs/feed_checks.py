"""Reports on the raw feed and the fetch log: arrivals, lateness, copies, dirt, list shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayroll.functions.parsing import VALUE_TYPE, coerce_measures as coerce
from dayroll.jobs.common import feed, fresh_layout, table
from dayroll.jobs.sql import NUMBER_REGEX, parsed
from dayroll.operators import quality
from dayroll.operators.latest import movie_day_values
from dayroll.sources.sinks import append_partitioned
from dayroll.sources.tables import scan_partitioned
from dayroll.spec import FEED_SCHEMA, MEASURES

# The day an incremental run is asked about, and the calendar of the feed.
TOUCHED_CUTOFF = "2024-03-25T00:00:00+00:00"
CALENDAR_START, CALENDAR_END = 20240304, 20240414


def days_touched_since(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Target days with feed rows fetched at or after the cutoff, the days to recompute."""
    return quality.days_touched_since(feed(spark, sf_dir), TOUCHED_CUTOFF)


def late_arrivals_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per target day: rows, rows arriving two or more days late, longest delay in hours."""
    return quality.late_arrivals(feed(spark, sf_dir))


def arrivals_by_day_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed rows and target days per UTC arrival day key."""
    return quality.arrivals_by_day_key(feed(spark, sf_dir))


def duplicate_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed rows delivered more than once."""
    return quality.duplicate_deliveries(feed(spark, sf_dir))


def malformed_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day and measure: missing, empty, malformed and usable values."""
    return quality.malformed_profile(feed(spark, sf_dir))


def revised_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ranked lists fetched under more than one request."""
    return quality.revised_lists(feed(spark, sf_dir))


def dropped_by_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day: rows the merge drops and rows it emits twice."""
    return quality.dropped_by_merge(feed(spark, sf_dir))


def fanout_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movie keys whose repeated rows multiply in the merge."""
    return quality.fanout_keys(feed(spark, sf_dir))


def rank_list_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per delivery: positions exactly 1..n and ranks within 1..n."""
    return quality.rank_list_integrity(feed(spark, sf_dir))


def rank_order_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per delivery: whether the list is ordered by audience."""
    return quality.rank_order_pairs(feed(spark, sf_dir))


def request_latency_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per target day: request latency summary from the fetch log."""
    return quality.request_latency(table(spark, sf_dir, "fetch_log"))


def fetch_row_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per successful request: claimed against delivered rows."""
    return quality.fetch_row_reconcile(table(spark, sf_dir, "fetch_log"), feed(spark, sf_dir))


def failed_requests_by_area(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per area: failures, empty answers and dark days."""
    return quality.failed_requests_by_area(table(spark, sf_dir, "fetch_log"))


def feed_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every area and day of the calendar: which of the four lists arrived."""
    return quality.feed_completeness(
        feed(spark, sf_dir), table(spark, sf_dir, "areas"), CALENDAR_START, CALENDAR_END
    )


def _span(rows: DataFrame) -> tuple[int, int]:
    """First and last target day of the feed (an empty feed has the usual calendar)."""
    first, last = rows.agg(F.min("load_dt"), F.max("load_dt")).first()
    return first or CALENDAR_START, last or CALENDAR_END


def province_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per province and day of the feed's span: areas, areas with all four lists, and their share."""
    rows = feed(spark, sf_dir)
    flags = quality.feed_completeness(rows, table(spark, sf_dir, "areas"), *_span(rows))
    provinces = table(spark, sf_dir, "areas").select("areaCd", "upperCd")
    per = flags.join(provinces, "areaCd").groupBy("upperCd", "load_dt").agg(
        F.count(F.lit(1)).alias("n_areas"),
        F.count(F.when(F.col("complete"), 1)).alias("n_complete"),
    )
    return per.withColumn("complete_share", F.col("n_complete") / F.col("n_areas"))


def area_coverage_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per area, runs of consecutive days of the feed's span without any list, to find outages."""
    rows = feed(spark, sf_dir)
    return quality.coverage_gaps(rows, table(spark, sf_dir, "areas"), *_span(rows))


def refetch_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The lists to request again, as every request for them failed, fell short or was never sent."""
    log = table(spark, sf_dir, "fetch_log")
    return quality.refetch_plan(log, feed(spark, sf_dir), table(spark, sf_dir, "areas"), *_span(log))


def audience_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Area-days whose audience departs from the area's other days and the day's other areas, to catch faulty deliveries."""
    values = movie_day_values(feed(spark, sf_dir), ["audiCnt"])
    area_days = values.groupBy("load_dt", "areaCd").agg(F.sum("audiCnt").cast("double").alias("audience"))
    names = table(spark, sf_dir, "areas").select("areaCd", "areaNm", "upperNm")
    return quality.audience_anomalies(area_days).join(names, "areaCd", "left")


QUARANTINE_COLUMNS = ["request_id", "load_dt", "areaCd", "rnum", "movieCd", "multiMovieYn", "repNationCd"]


def quarantine_unmergeable_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage rows that pass the merge checks; write the others, with reasons, to a quarantine table."""
    layout = fresh_layout(spark, "quarantine")
    rows = feed(spark, sf_dir)
    append_partitioned(quality.clean_rows(rows), layout.staged, ("load_dt",))
    quarantine = f"{layout.root}/quarantine"
    append_partitioned(quality.quarantine_rows(rows, QUARANTINE_COLUMNS), quarantine, ("load_dt",))
    schema = T.StructType([FEED_SCHEMA[c] for c in QUARANTINE_COLUMNS] + [T.StructField("reason", T.StringType())])
    return scan_partitioned(spark, quarantine, schema, QUARANTINE_COLUMNS + ["reason"])


def coerce_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every feed row with its 14 measures as decimal(20,2), leniently parsed."""
    rows = feed(spark, sf_dir).select("request_id", "load_dt", "areaCd", "movieCd", *MEASURES)
    return coerce(rows, MEASURES, VALUE_TYPE)


DAYS_TOUCHED_SINCE_SQL = (
    "SELECT load_dt, COUNT(*) FILTER (WHERE fetched_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00') AS n_new_rows, "
    "COUNT(*) AS n_rows, MIN(fetched_at) FILTER (WHERE fetched_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00') AS first_new "
    "FROM boxoffice_feed GROUP BY load_dt HAVING n_new_rows > 0"
)

_DAY_START = "CAST(strptime(CAST(load_dt AS VARCHAR), '%Y%m%d') AS TIMESTAMP)"
LATE_ARRIVALS_BY_DAY_SQL = (
    "SELECT load_dt, COUNT(*) AS n_rows, "
    f"COUNT(*) FILTER (WHERE (fetched_at AT TIME ZONE 'UTC') >= {_DAY_START} + INTERVAL 2 DAY) AS n_late, "
    f"MAX(epoch_us((fetched_at AT TIME ZONE 'UTC')) - epoch_us({_DAY_START})) / 3600000000.0 AS max_delay_hours "
    "FROM boxoffice_feed GROUP BY load_dt"
)

ARRIVALS_BY_DAY_KEY_SQL = (
    "SELECT CAST(strftime((fetched_at AT TIME ZONE 'UTC'), '%Y%m%d') AS INTEGER) AS day_key, "
    "COUNT(*) AS n_rows, COUNT(DISTINCT load_dt) AS n_load_days FROM boxoffice_feed GROUP BY 1"
)

DUPLICATE_DELIVERIES_SQL = (
    "SELECT request_id, load_dt, areaCd, rnum, COUNT(*) AS copies FROM boxoffice_feed "
    "GROUP BY ALL HAVING COUNT(*) >= 2"
)

MALFORMED_MEASURES_SQL = " UNION ALL ".join(
    f"SELECT load_dt, '{m}' AS measure, COUNT(*) FILTER (WHERE {m} IS NULL) AS n_null, "
    f"COUNT(*) FILTER (WHERE {m} IS NOT NULL AND trim({m}) = '') AS n_empty, "
    f"COUNT(*) FILTER (WHERE trim({m}) <> '' AND NOT regexp_full_match(trim({m}), '{NUMBER_REGEX}')) AS n_bad, "
    f"COUNT(*) FILTER (WHERE regexp_full_match(trim({m}), '{NUMBER_REGEX}')) AS n_ok "
    "FROM boxoffice_feed GROUP BY load_dt"
    for m in MEASURES
)

REVISED_LISTS_SQL = (
    "SELECT load_dt, areaCd, multiMovieYn, repNationCd, COUNT(DISTINCT request_id) AS n_requests, "
    "MIN(fetched_at) AS first_fetch, MAX(fetched_at) AS last_fetch, COUNT(*) AS n_rows "
    "FROM boxoffice_feed GROUP BY ALL HAVING COUNT(DISTINCT request_id) >= 2"
)

DROPPED_BY_MERGE_SQL = (
    "SELECT load_dt, COUNT(*) FILTER (WHERE multiMovieYn IS NOT NULL AND repNationCd IS NOT NULL) AS n_both_labels, "
    "COUNT(*) FILTER (WHERE movieCd IS NULL AND multiMovieYn IS NULL AND repNationCd IS NULL) AS n_null_key_doubled "
    "FROM boxoffice_feed GROUP BY load_dt"
)

FANOUT_KEYS_SQL = (
    "SELECT load_dt, areaCd, movieCd, n_left, n_right, n_left * n_right AS merged_rows FROM ("
    "SELECT load_dt, areaCd, movieCd, COUNT(*) FILTER (WHERE repNationCd IS NULL) AS n_left, "
    "COUNT(*) FILTER (WHERE multiMovieYn IS NULL) AS n_right FROM boxoffice_feed "
    "WHERE movieCd IS NOT NULL GROUP BY ALL) WHERE n_left >= 1 AND n_right >= 1 AND n_left * n_right > 1"
)

RANK_LIST_INTEGRITY_SQL = (
    "WITH d AS (SELECT DISTINCT request_id, rnum, "
    f"{parsed('rnum', 'DECIMAL(20,2)')} AS pos, {parsed('rank', 'DECIMAL(20,2)')} AS rk FROM boxoffice_feed), "
    "g AS (SELECT request_id, COUNT(DISTINCT rnum) AS n_rows, COUNT(DISTINCT pos) AS n_pos, "
    "MIN(pos) AS min_pos, MAX(pos) AS max_pos, BOOL_AND(pos IS NOT NULL AND pos = floor(pos)) AS whole, "
    "BOOL_AND(rk IS NOT NULL) AS rk_set, MIN(rk) AS min_rk, MAX(rk) AS max_rk FROM d GROUP BY request_id) "
    "SELECT request_id, n_rows, COALESCE(whole AND n_pos = n_rows AND min_pos = 1 AND max_pos = n_rows "
    "AND rk_set AND min_rk >= 1 AND max_rk <= n_rows, FALSE) AS ok FROM g"
)

RANK_ORDER_CHECK_SQL = (
    f"WITH d AS (SELECT DISTINCT request_id, rnum, {parsed('rank')} AS rk, {parsed('audiCnt')} AS au "
    "FROM boxoffice_feed), "
    "p AS (SELECT a.request_id, COUNT(*) AS n FROM d a JOIN d b ON a.request_id = b.request_id "
    "AND a.rk < b.rk AND a.au < b.au GROUP BY a.request_id) "
    "SELECT r.request_id, COALESCE(p.n, 0) AS n_pairs, COALESCE(p.n, 0) = 0 AS ok "
    "FROM (SELECT DISTINCT request_id FROM boxoffice_feed) r LEFT JOIN p ON r.request_id = p.request_id"
)

REQUEST_LATENCY_BY_DAY_SQL = (
    "SELECT load_dt, COUNT(*) AS n_requests, AVG(epoch_us(responded_at) - epoch_us(requested_at)) / 1000.0 AS mean_ms, "
    "MAX(epoch_us(responded_at) - epoch_us(requested_at)) / 1000.0 AS max_ms, "
    "COUNT(*) FILTER (WHERE epoch_us(responded_at) - epoch_us(requested_at) >= 2000000) AS n_slow "
    "FROM fetch_log GROUP BY load_dt"
)

FETCH_ROW_RECONCILE_SQL = (
    "SELECT f.request_id, f.load_dt, f.areaCd, f.reported_rows AS reported, COALESCE(d.n, 0) AS delivered, "
    "CASE WHEN f.reported_rows IS NULL THEN 'unknown' WHEN COALESCE(d.n, 0) = f.reported_rows THEN 'match' "
    "WHEN COALESCE(d.n, 0) < f.reported_rows THEN 'short' ELSE 'over' END AS status "
    "FROM fetch_log f LEFT JOIN (SELECT request_id, COUNT(DISTINCT rnum) AS n FROM boxoffice_feed GROUP BY 1) d "
    "ON f.request_id = d.request_id WHERE f.result_code <> 'ERROR'"
)

FAILED_REQUESTS_BY_AREA_SQL = (
    "SELECT areaCd, SUM(n) AS n_requests, SUM(e) AS n_error, SUM(m) AS n_empty, "
    "CAST(SUM(e) AS DOUBLE) / SUM(n) AS error_rate, COUNT(*) FILTER (WHERE e = n) AS n_dark_days FROM ("
    "SELECT areaCd, load_dt, COUNT(*) AS n, COUNT(*) FILTER (WHERE result_code = 'ERROR') AS e, "
    "COUNT(*) FILTER (WHERE result_code = 'EMPTY') AS m FROM fetch_log GROUP BY ALL) GROUP BY areaCd"
)

FEED_COMPLETENESS_SQL = (
    "WITH cal AS (SELECT a.areaCd, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS load_dt FROM areas a, "
    "generate_series(DATE '2024-03-04', DATE '2024-04-14', INTERVAL 1 DAY) t(d)), "
    "f AS (SELECT areaCd, load_dt, "
    "BOOL_OR(multiMovieYn = 'Y' AND repNationCd IS NULL) AS y, BOOL_OR(multiMovieYn = 'N' AND repNationCd IS NULL) AS n, "
    "BOOL_OR(repNationCd = 'K' AND multiMovieYn IS NULL) AS k, BOOL_OR(repNationCd = 'F' AND multiMovieYn IS NULL) AS f, "
    "COUNT(*) AS c FROM boxoffice_feed GROUP BY ALL) "
    "SELECT cal.areaCd, cal.load_dt, COALESCE(y, FALSE) AS has_y, COALESCE(n, FALSE) AS has_n, "
    "COALESCE(k, FALSE) AS has_k, COALESCE(f, FALSE) AS has_f, "
    "COALESCE(y AND n AND k AND f, FALSE) AS complete, COALESCE(c, 0) AS n_rows "
    "FROM cal LEFT JOIN f ON cal.areaCd = f.areaCd AND cal.load_dt = f.load_dt"
)

_REASONS = (
    "[CASE WHEN movieCd IS NULL OR trim(movieCd) = '' THEN 'no_key' END, "
    "CASE WHEN multiMovieYn IS NOT NULL AND repNationCd IS NOT NULL THEN 'both_labels' END, "
    "CASE WHEN multiMovieYn IS NULL AND repNationCd IS NULL THEN 'no_label' END, "
    "CASE WHEN (multiMovieYn IS NOT NULL AND multiMovieYn NOT IN ('Y', 'N')) "
    "OR (repNationCd IS NOT NULL AND repNationCd NOT IN ('K', 'F')) THEN 'bad_label' END]"
)
QUARANTINE_UNMERGEABLE_ROWS_SQL = (
    f"SELECT request_id, load_dt, areaCd, rnum, movieCd, multiMovieYn, repNationCd, reason FROM ("
    f"SELECT *, unnest(list_filter({_REASONS}, lambda x: x IS NOT NULL)) AS reason FROM boxoffice_feed)"
)

COERCE_MEASURES_SQL = (
    "SELECT request_id, load_dt, areaCd, movieCd, "
    + ", ".join(f"{parsed(m, 'DECIMAL(20,2)')} AS {m}" for m in MEASURES)
    + " FROM boxoffice_feed"
)

PROVINCE_COMPLETENESS_SQL = (
    f"SELECT a.upperCd, c.load_dt, COUNT(*) AS n_areas, COUNT(*) FILTER (WHERE c.complete) AS n_complete, "
    f"COUNT(*) FILTER (WHERE c.complete) * 1.0 / COUNT(*) AS complete_share "
    f"FROM ({FEED_COMPLETENESS_SQL}) c JOIN areas a ON c.areaCd = a.areaCd GROUP BY 1, 2"
)

AREA_COVERAGE_GAPS_SQL = (
    "WITH cal AS (SELECT a.areaCd, CAST(d AS DATE) AS day FROM areas a, "
    "generate_series(DATE '2024-03-04', DATE '2024-04-14', INTERVAL 1 DAY) t(d)), "
    "seen AS (SELECT DISTINCT areaCd, CAST(strptime(CAST(load_dt AS VARCHAR), '%Y%m%d') AS DATE) AS day "
    "FROM boxoffice_feed), "
    "e AS (SELECT * FROM cal WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.areaCd = cal.areaCd AND s.day = cal.day)), "
    "r AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY areaCd ORDER BY day) AS INTEGER) AS run FROM e) "
    "SELECT areaCd, MIN(day) AS gap_start, MAX(day) AS gap_end, COUNT(*) AS n_days FROM r GROUP BY areaCd, run"
)

REFETCH_PLAN_SQL = (
    "WITH n AS (SELECT request_id, COUNT(DISTINCT rnum) AS n FROM boxoffice_feed GROUP BY 1), "
    "q AS (SELECT l.*, l.result_code = 'EMPTY' OR (l.result_code = 'OK' AND COALESCE(n.n, 0) >= GREATEST(1, COALESCE(reported_rows, 0))) AS done "
    "FROM fetch_log l LEFT JOIN n USING (request_id)), "
    "d AS (SELECT CAST(strftime(t.d, '%Y%m%d') AS INTEGER) AS load_dt FROM (SELECT UNNEST(generate_series("
    "strptime(CAST(MIN(load_dt) AS VARCHAR), '%Y%m%d'), strptime(CAST(MAX(load_dt) AS VARCHAR), '%Y%m%d'), INTERVAL 1 DAY)) AS d FROM fetch_log) t), "
    "f(multiMovieYn, repNationCd) AS (VALUES ('Y', NULL), ('N', NULL), (NULL, 'K'), (NULL, 'F')), "
    "a AS (SELECT areaCd FROM areas UNION SELECT areaCd FROM fetch_log) "
    "SELECT d.load_dt, a.areaCd, f.multiMovieYn, f.repNationCd, CASE WHEN BOOL_OR(q.result_code = 'OK') THEN 'short' "
    "WHEN COUNT(q.request_id) > 0 THEN 'failed' ELSE 'never_asked' END AS reason, COUNT(q.request_id) AS attempts, "
    "MAX(q.requested_at) AS last_attempt FROM a CROSS JOIN d CROSS JOIN f LEFT JOIN q ON q.load_dt = d.load_dt AND q.areaCd = a.areaCd "
    "AND q.multiMovieYn IS NOT DISTINCT FROM f.multiMovieYn AND q.repNationCd IS NOT DISTINCT FROM f.repNationCd "
    "GROUP BY 1, 2, 3, 4 HAVING NOT COALESCE(BOOL_OR(q.done), FALSE)"
)
