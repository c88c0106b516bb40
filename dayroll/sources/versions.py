"""Day-partitioned tables whose days change all at once.

New rows go to a folder of their own, ``<table>/version=<name>/load_dt=<day>/…``,
which nobody reads yet.  Then a single small file is added to the log beside the
tables, ``_publications``.  It lists, for every table of the folder, the versions
that hold each day, so all days of all tables change together.  A run that fails
before that changes nothing, however far it came.

Earlier versions stay, and so do the earlier lists, so a publication can be
taken back.  Days that no list names are read from plain ``<table>/load_dt=<day>``
directories.  The tables of a folder have one writer at a time.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayroll.sources.sinks import laid_out
from dayroll.sources.tables import restored_labels, scan_partitioned

LIST_SCHEMA = "table string, load_dt int, version string, days int"
PLAIN = "plain"  # stands in a list for a day's plain directory


def _place(table: str) -> tuple[str, str]:
    """The log that a table belongs to, and its name there."""
    folder, _, name = table.rstrip("/").rpartition("/")
    return f"{folder}/_publications", name


def publication_numbers(spark: SparkSession, table: str) -> list[int]:
    """The publications of the table's folder, oldest first (a file listing, no Spark job)."""
    try:
        files = spark.read.schema(LIST_SCHEMA).parquet(_place(table)[0]).inputFiles()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return []
        raise
    return sorted({int(number) for file in files for number in re.findall(r"publication=(\d+)/", file)})


def _listed(spark: SparkSession, table: str, publication: int | None = None) -> list[Row]:
    """The list of ``publication`` (default: the last): a row for each table, day and version, by table and day."""
    numbers = [publication] if publication else publication_numbers(spark, table)[-1:]
    log = _place(table)[0]
    return [row for n in numbers for row in spark.read.schema(LIST_SCHEMA).parquet(f"{log}/publication={n}").collect()]


def day_versions(spark: SparkSession, table: str, publication: int | None = None) -> dict[int, list[str]]:
    """For each day that the list names: the versions of ``table`` that hold its rows."""
    versions: dict[int, list[str]] = {}
    for row in _listed(spark, table, publication):
        if row.table == _place(table)[1]:
            versions.setdefault(row.load_dt, []).extend([row.version] if row.version else [])
    return versions


def write_version(
    rows: DataFrame, table: str, partition_by: Sequence[str] = (), version: str | None = None, by_day: bool = False
) -> str:
    """Write ``rows`` (with ``load_dt``) where no reader looks yet; return the version's name.

    A given name replaces what an earlier attempt wrote under it.  Rows that
    are already partitioned ``by_day`` are written as they lie.
    """
    version = version or uuid.uuid4().hex[:16]
    partition_by = ("load_dt", *partition_by)
    rows = laid_out(rows, partition_by)
    (rows if by_day else rows.hint("rebalance", *partition_by)).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(f"{table.rstrip('/')}/version={version}")
    return version


def publish(spark: SparkSession, changes: dict[str, str | None], days: Iterable[int], replaces: bool = True) -> None:
    """Let ``days`` of each table hold the rows of its version (None: no rows), instead of or beside what they hold.

    The tables share a folder.
    """
    days = sorted({int(d) for d in days})
    listed = _listed(spark, next(iter(changes)))
    rows = []
    for table, version in changes.items():
        name = _place(table)[1]
        held: dict[int, list] = {}
        for row in listed:
            if row.table == name:
                held.setdefault(row.load_dt, []).append((row.version, row.days))
        for day in days:
            kept = [] if replaces else [v for v in held.get(day, [(PLAIN, 1)]) if v[0] and v[0] != version]
            rows += [(name, day, *v) for v in [*kept, (version, len(days))]]
    _write_list(spark, next(iter(changes)), listed, rows)


def _write_list(spark: SparkSession, table: str, listed: list[Row], rows: list[tuple]) -> None:
    changed = {(name, day) for name, day, *_ in rows}
    rows = [tuple(row) for row in listed if (row.table, row.load_dt) not in changed] + rows
    log, number = _place(table)[0], time.time_ns()
    spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1).write.parquet(f"{log}/publication={number}")


def take_back(spark: SparkSession, table: str, publication: int, days: Iterable[int]) -> None:
    """Let ``days`` of every table of the folder hold again what they held before ``publication``."""
    days = {int(d) for d in days}
    earlier = [n for n in publication_numbers(spark, table) if n < publication]
    before = [row for row in _listed(spark, table, earlier[-1]) if row.load_dt in days] if earlier else []
    listed = _listed(spark, table)
    named = {(row.table, row.load_dt) for row in before}
    plain = {(row.table, row.load_dt) for row in listed if row.load_dt in days} - named
    _write_list(spark, table, listed, [tuple(row) for row in before] + [(*day, PLAIN, 1) for day in plain])


def read_version(spark: SparkSession, table: str, versions: Sequence[str], schema: T.StructType, labels: Sequence[str] = ()) -> DataFrame:
    """All rows of some versions, published or not, with the column ``version``."""
    root = table.rstrip("/")
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("version", T.StringType())])).option("basePath", root)
    return restored_labels(rows.parquet(*(f"{root}/version={v}" for v in versions)), labels).select(*schema.names, "version")


def scan_versions(
    spark: SparkSession, table: str, schema: T.StructType, columns: list[str] | None = None, labels: Sequence[str] = ()
) -> DataFrame:
    """Read what was published last of every day; a table that was never written reads as zero rows."""
    name, order = _place(table)[1], columns or schema.names
    listed = [row for row in _listed(spark, table) if row.table == name]
    if not listed:
        return scan_partitioned(spark, table, schema, order, missing_ok=True, labels=labels)
    held: dict[str, list[Row]] = {}
    for row in listed:
        held.setdefault(row.version, []).append(row)
    parts = []
    if versions := [v for v in held if v and v != PLAIN]:
        rows = read_version(spark, table, versions, schema, labels)
        for version in versions:
            days = [row.load_dt for row in held[version]]
            if len(days) < held[version][0].days:  # its other days have newer versions
                rows = rows.where((F.col("version") != version) | F.col("load_dt").isin(days))
        parts.append(rows.select(*order))
    try:
        plain = spark.read.schema(schema).option("basePath", table).parquet(f"{table.rstrip('/')}/load_dt=*")
        changed = {row.load_dt for row in listed} - {row.load_dt for row in held.get(PLAIN, [])}
        parts.append(restored_labels(plain.where(~F.col("load_dt").isin(*changed)), labels).select(*order))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    if not parts:
        return spark.createDataFrame([], schema).select(*order)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
