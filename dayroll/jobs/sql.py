"""SQL fragments shared by the statements that state the jobs' results (DuckDB dialect, tables as views)."""

from __future__ import annotations

from dayroll.spec import MEASURES, MERGED_COLUMNS

# The lenient number rule: trimmed text of an optional '-', ASCII digits and
# an optional '.' plus digits; everything else is NULL.
NUMBER_REGEX = r"-?[0-9]+(\.[0-9]+)?"


def parsed(column: str, dtype: str = "DECIMAL(28,6)") -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({column}), '{NUMBER_REGEX}') "
        f"THEN TRY_CAST(trim({column}) AS {dtype}) END"
    )


def merged_rows_sql(source: str = "boxoffice_feed") -> str:
    """Merged rows of ``source``: full outer join of its two label feeds on
    (load_dt, areaCd, movieCd), column-wise left-else-right."""
    return (
        "SELECT "
        + ", ".join(f"COALESCE(l.{c}, r.{c}) AS {c}" for c in MERGED_COLUMNS)
        + f" FROM (SELECT * FROM {source} WHERE repNationCd IS NULL) l"
        + f" FULL JOIN (SELECT * FROM {source} WHERE multiMovieYn IS NULL) r"
        + " ON l.load_dt = r.load_dt AND l.areaCd = r.areaCd AND l.movieCd = r.movieCd"
    )


MERGED_ROWS_SQL = merged_rows_sql()

SUM_LIST_SQL = ", ".join(f"CAST(SUM({parsed(m)}) AS DOUBLE) AS sum_{m}" for m in MEASURES)

# Latest-value CTE pieces: a row's recency is (fetched_at, request_id).
def latest_value(value_sql: str, usable_sql: str | None = None) -> str:
    cond = usable_sql or f"({value_sql}) IS NOT NULL"
    return f"arg_max({value_sql}, (fetched_at, request_id)) FILTER (WHERE {cond})"


def movie_day_sql(measures: dict[str, str], usable_sql: str | None = None, dtype: str = "DECIMAL(20,2)") -> str:
    """One row per (load_dt, areaCd, trimmed movieCd) with latest usable parsed values."""
    picks = ", ".join(
        f"{latest_value(parsed(src, dtype), usable_sql)} AS {name}" for name, src in measures.items()
    )
    return (
        f"SELECT load_dt, areaCd, trim(movieCd) AS movieCd, {picks} "
        "FROM boxoffice_feed WHERE trim(movieCd) <> '' GROUP BY load_dt, areaCd, trim(movieCd)"
    )
