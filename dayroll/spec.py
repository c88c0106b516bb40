"""Column layout of the box-office tables and the merge/summary configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The fourteen box-office measures, in the order their sums are reported.
MEASURES: tuple[str, ...] = (
    "rnum", "rank", "rankInten", "salesAmt", "salesShare", "salesInten", "salesChange",
    "salesAcc", "audiCnt", "audiInten", "audiChange", "audiAcc", "scrnCnt", "showCnt",
)

# Columns of a merged row, in published order.
MERGED_COLUMNS: tuple[str, ...] = (
    "load_dt", "areaCd", "movieCd", "movieNm", "openDt", "rnum", "rank", "rankInten",
    "rankOldAndNew", "salesAmt", "salesShare", "salesInten", "salesChange", "salesAcc",
    "audiCnt", "audiInten", "audiChange", "audiAcc", "scrnCnt", "showCnt",
    "multiMovieYn", "repNationCd",
)

_S = T.StringType()

FEED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("load_dt", T.IntegerType()),
        T.StructField("areaCd", _S),
        T.StructField("fetched_at", T.TimestampType()),
        *[T.StructField(c, _S) for c in ("rnum", "rank", "rankInten", "rankOldAndNew",
                                          "movieCd", "movieNm", "openDt", "salesAmt",
                                          "salesShare", "salesInten", "salesChange",
                                          "salesAcc", "audiCnt", "audiInten", "audiChange",
                                          "audiAcc", "scrnCnt", "showCnt", "multiMovieYn",
                                          "repNationCd")],
    ]
)

MERGED_SCHEMA = T.StructType(
    [T.StructField("load_dt", T.IntegerType())]
    + [T.StructField(c, _S) for c in MERGED_COLUMNS[1:]]
)

PUBLISHED_SCHEMA = T.StructType(
    MERGED_SCHEMA.fields + [T.StructField("published_at", T.TimestampType())]
)

FETCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("load_dt", T.IntegerType()),
        T.StructField("areaCd", _S),
        T.StructField("multiMovieYn", _S),
        T.StructField("repNationCd", _S),
        T.StructField("item_per_page", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("responded_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("result_code", _S),
        T.StructField("reported_rows", T.IntegerType()),
        T.StructField("payload_bytes", T.LongType()),
    ]
)

MOVIE_INFO_SCHEMA = T.StructType(
    [
        T.StructField("movieCd", _S),
        T.StructField("movieNm", _S),
        T.StructField("movieNmEn", _S),
        T.StructField("prdtYear", T.IntegerType()),
        T.StructField("openDt", T.DateType()),
        T.StructField("showTm", T.IntegerType()),
        T.StructField("typeNm", _S),
        T.StructField("prdtStatNm", _S),
        T.StructField("multiMovieYn", _S),
        T.StructField("repNationCd", _S),
        T.StructField("nations", T.ArrayType(_S)),
        T.StructField("genres", T.ArrayType(_S)),
        T.StructField(
            "directors",
            T.ArrayType(T.StructType([T.StructField("peopleNm", _S), T.StructField("peopleNmEn", _S)])),
        ),
        T.StructField("watchGradeNm", _S),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

AREAS_SCHEMA = T.StructType(
    [
        T.StructField("areaCd", _S),
        T.StructField("areaNm", _S),
        T.StructField("upperCd", _S),
        T.StructField("upperNm", _S),
        T.StructField("screens", T.IntegerType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "boxoffice_feed": FEED_SCHEMA,
    "fetch_log": FETCH_LOG_SCHEMA,
    "movie_info": MOVIE_INFO_SCHEMA,
    "areas": AREAS_SCHEMA,
    "published_merged": PUBLISHED_SCHEMA,
}


@dataclass(frozen=True)
class BoxOfficeSpec:
    """What the merge and the summaries work on.

    ``left_dim`` is the label carried by the left feed (its rows lack
    ``right_dim``) and vice versa.  ``keys`` are matched with plain equality
    inside each ``scope`` (a day and an area): pairs never cross a scope.
    """

    day: str = "load_dt"
    scope: tuple[str, ...] = ("load_dt", "areaCd")
    keys: tuple[str, ...] = ("movieCd",)
    left_dim: str = "multiMovieYn"
    right_dim: str = "repNationCd"
    measures: tuple[str, ...] = MEASURES
    columns: tuple[str, ...] = MERGED_COLUMNS

    @property
    def join_keys(self) -> tuple[str, ...]:
        return tuple(self.scope) + tuple(self.keys)

    @property
    def dims(self) -> tuple[str, str]:
        return (self.left_dim, self.right_dim)


DEFAULT_SPEC = BoxOfficeSpec()
