"""Streaming jobs: the feed and the fetch log read as arriving files.

Each job streams the table's Parquet files from the input folder (a table
stored as one file is picked out of the folder by its name), keeps its checkpoint and outputs in a fresh
folder inside the shared checkpoint folder, runs until it has caught up
with everything available, and returns the table it keeps current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayroll.jobs.common import fresh_layout
from dayroll.jobs.merged import SUMMARY_BY_NATION_SQL
from dayroll.jobs.movies import LATEST_LIST_SNAPSHOT_SQL
from dayroll.jobs.sql import parsed
from dayroll.streaming import feeds as stream_feeds
from dayroll.streaming.fetches import request_monitor
from dayroll.sources.tables import table_path
from dayroll.spec import TABLE_SCHEMAS



def _landing(spark: SparkSession, sf_dir: str, name: str) -> tuple[str, str | None]:
    schema = TABLE_SCHEMAS[name]
    return stream_feeds.landing_of(spark, table_path(sf_dir, name), schema)


def incremental_refresh_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merged rows and label summaries kept current as feed files arrive; the per-nation summaries."""
    layout = fresh_layout(spark, "refresh")
    folder, glob = _landing(spark, sf_dir, "boxoffice_feed")
    return stream_feeds.incremental_refresh(spark, folder, layout, f"{layout.root}/_checkpoint", file_glob=glob)


def stream_distinct_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed rows streamed into a staging table, each distinct row once."""
    root = fresh_layout(spark, "distinct").root
    folder, glob = _landing(spark, sf_dir, "boxoffice_feed")
    return stream_feeds.distinct_rows(spark, folder, f"{root}/staged", f"{root}/_checkpoint", file_glob=glob)


def stream_late_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day: rows accepted within two days, rows set aside as late, accepted audience."""
    root = fresh_layout(spark, "late").root
    folder, glob = _landing(spark, sf_dir, "boxoffice_feed")
    return stream_feeds.late_rows(spark, folder, root, f"{root}/_checkpoint", file_glob=glob)


def stream_hourly_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed arrivals per hour of arrival time."""
    root = fresh_layout(spark, "hourly").root
    folder, glob = _landing(spark, sf_dir, "boxoffice_feed")
    return stream_feeds.hourly_arrivals(spark, folder, root, f"{root}/_checkpoint", file_glob=glob)


def stream_request_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per target day: successful, empty and failed requests as the fetch log grows."""
    root = fresh_layout(spark, "monitor").root
    folder, glob = _landing(spark, sf_dir, "fetch_log")
    return request_monitor(spark, folder, f"{root}/per_day", f"{root}/_checkpoint", file_glob=glob)


def stream_latest_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each ranked list's latest delivery, kept current as feed rows arrive."""
    root = fresh_layout(spark, "latest").root
    folder, glob = _landing(spark, sf_dir, "boxoffice_feed")
    return stream_feeds.latest_lists(spark, folder, f"{root}/latest_lists", f"{root}/_checkpoint", file_glob=glob)


INCREMENTAL_REFRESH_STREAM_SQL = SUMMARY_BY_NATION_SQL
STREAM_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM boxoffice_feed"
_DEADLINE = "CAST(strptime(CAST(load_dt AS VARCHAR), '%Y%m%d') AS TIMESTAMP) + INTERVAL 2 DAY"
STREAM_LATE_ROWS_SQL = (
    f"SELECT load_dt, COUNT(*) FILTER (WHERE (fetched_at AT TIME ZONE 'UTC') < {_DEADLINE}) AS n_accepted, "
    f"COUNT(*) FILTER (WHERE (fetched_at AT TIME ZONE 'UTC') >= {_DEADLINE}) AS n_late, "
    f"CAST(SUM({parsed('audiCnt')}) FILTER (WHERE (fetched_at AT TIME ZONE 'UTC') < {_DEADLINE}) AS DOUBLE) AS sum_audiCnt "
    "FROM boxoffice_feed GROUP BY load_dt"
)
STREAM_HOURLY_ARRIVALS_SQL = (
    "SELECT date_trunc('hour', (fetched_at AT TIME ZONE 'UTC')) AS window_start, COUNT(*) AS n_rows, "
    "COUNT(DISTINCT request_id) AS n_requests, COUNT(DISTINCT areaCd) AS n_areas FROM boxoffice_feed GROUP BY 1"
)
STREAM_REQUEST_MONITOR_SQL = (
    "SELECT load_dt, COUNT(*) AS n_requests, COUNT(*) FILTER (WHERE result_code = 'OK') AS n_ok, "
    "COUNT(*) FILTER (WHERE result_code = 'EMPTY') AS n_empty, COUNT(*) FILTER (WHERE result_code = 'ERROR') AS n_error, "
    "MAX(responded_at) AS last_response FROM fetch_log GROUP BY load_dt"
)
STREAM_LATEST_LISTS_SQL = LATEST_LIST_SNAPSHOT_SQL
