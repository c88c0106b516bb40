"""The merge and summary rules on a hand-made golden day (one area)."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayroll.functions.parsing import coerce_measures
from dayroll.operators.merge import merge_feeds, merge_feeds_full_outer, merge_parts
from dayroll.operators.summaries import sum_measures, summarize_by, summarize_both, totals_agree
from dayroll.spec import BoxOfficeSpec

COLS = ["load_dt", "areaCd", "movieCd", "title", "rank", "salesAmt", "audiCnt", "multiMovieYn", "repNationCd"]
SPEC = BoxOfficeSpec(columns=tuple(COLS), measures=("rank", "salesAmt", "audiCnt"))

# movieCd, title, rank, salesAmt, multiMovieYn, repNationCd (made-up films)
GOLDEN = [
    ("m1", "Alpha", "1", "100", "N", None),
    ("m1", "Alpha", "2", "999", None, "K"),
    ("m2", "Beta", "1", "10", "Y", None),
    ("m3", "Gamma", "1", "50", None, "F"),
    ("m4", None, "2", None, "N", None),
    ("m4", "Delta", "3", "40", None, "F"),
    ("m5", "Epsilon", "4", "7", None, None),
    ("m6", "Zeta", "5", "1000", "Y", "K"),
    ("m7", "Eta", "2", "5", "Y", None),
    ("m7", "Eta", "4", "6", None, "K"),
    ("m7", "Eta", "5", "8", None, "F"),
    (None, "Theta", "6", "3", None, None),
    ("m9", "Iota", "3", "1,000", "N", None),
]

EXPECTED_MERGED = sorted(
    [
        ("m1", "Alpha", "1", "100", "N", "K"),
        ("m2", "Beta", "1", "10", "Y", None),
        ("m3", "Gamma", "1", "50", None, "F"),
        ("m4", "Delta", "2", "40", "N", "F"),
        ("m5", "Epsilon", "4", "7", None, None),
        ("m7", "Eta", "2", "5", "Y", "K"),
        ("m7", "Eta", "2", "5", "Y", "F"),
        (None, "Theta", "6", "3", None, None),
        (None, "Theta", "6", "3", None, None),
        ("m9", "Iota", "3", "1,000", "N", None),
    ],
    key=repr,
)

SCHEMA = T.StructType(
    [T.StructField("load_dt", T.IntegerType()), T.StructField("areaCd", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in ("movieCd", "title", "rank", "salesAmt", "audiCnt",
                                                  "multiMovieYn", "repNationCd")]
)


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(20150101, "A", m, t, r, s, None, y, n) for (m, t, r, s, y, n) in GOLDEN]
    return spark.createDataFrame(rows, SCHEMA)


def _merged_tuples(df):
    return sorted(
        [(r.movieCd, r.title, r["rank"], r.salesAmt, r.multiMovieYn, r.repNationCd) for r in df.collect()],
        key=repr,
    )


@pytest.mark.parametrize("merge", [merge_feeds, merge_feeds_full_outer])
def test_golden_merge(golden, merge):
    assert _merged_tuples(merge(golden, SPEC)) == EXPECTED_MERGED


def test_match_origins(golden):
    how = {}
    for r in merge_parts(golden, SPEC).collect():
        how[(r.movieCd, r.how)] = how.get((r.movieCd, r.how), 0) + 1
    assert how[("m1", "matched")] == 1
    assert how[("m5", "matched")] == 1  # both labels NULL: pairs with itself
    assert how[("m7", "matched")] == 2  # 1 x 2 fan-out
    assert how[(None, "left_only")] == 1 and how[(None, "right_only")] == 1
    assert ("m6", "matched") not in how  # both labels set: dropped


def test_golden_summaries(golden):
    merged = merge_feeds(golden, SPEC)
    multi = {r.multiMovieYn: (r.sum_rank, r.sum_salesAmt, r.sum_audiCnt) for r in summarize_by(merged, "multiMovieYn", SPEC).collect()}
    nation = {r.repNationCd: (r.sum_rank, r.sum_salesAmt, r.sum_audiCnt) for r in summarize_by(merged, "repNationCd", SPEC).collect()}
    assert multi == {"N": (6.0, 140.0, None), "Y": (5.0, 20.0, None), None: (17.0, 63.0, None)}
    assert nation == {"K": (3.0, 105.0, None), "F": (5.0, 95.0, None), None: (20.0, 23.0, None)}


def test_one_pass_summaries_equal_the_two(golden):
    merged = merge_feeds(golden, SPEC)
    both = {(r.dimension, r.label): r.sum_salesAmt for r in summarize_both(merged, SPEC).collect()}
    assert both[("multiMovieYn", None)] == 63.0
    assert both[("repNationCd", None)] == 23.0
    agree = totals_agree(merged, SPEC).collect()
    assert all(r.agree for r in agree)


def test_strict_coercion_raises_on_malformed(golden):
    lenient = coerce_measures(golden, ["salesAmt"]).where(F.col("movieCd") == "m9").collect()
    assert lenient[0].salesAmt is None
    with pytest.raises(Exception, match="malformed value in salesAmt"):
        coerce_measures(golden, ["salesAmt"], strict=True).collect()


def test_key_never_matches_across_days_or_areas(spark):
    rows = [
        (20150101, "A", "m1", "t", "1", "1", None, "N", None),
        (20150102, "A", "m1", "t", "2", "2", None, None, "K"),
        (20150101, "B", "m1", "t", "3", "3", None, None, "F"),
    ]
    merged = merge_feeds(spark.createDataFrame(rows, SCHEMA), SPEC).collect()
    assert len(merged) == 3
    assert all((r.multiMovieYn is None) != (r.repNationCd is None) for r in merged)


def test_awkward_columns_pass_through(spark):
    schema = T.StructType([
        T.StructField("load_dt", T.IntegerType()), T.StructField("areaCd", T.StringType()),
        T.StructField("movieCd", T.StringType()), T.StructField("odd name.x", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())), T.StructField("props", T.MapType(T.StringType(), T.LongType())),
        T.StructField("info", T.StructType([T.StructField("a", T.LongType())])),
        T.StructField("multiMovieYn", T.StringType()), T.StructField("repNationCd", T.StringType()),
    ])
    rows = [
        (1, "A", "m", "left", ["x"], None, {"a": 1}, "Y", None),
        (1, "A", "m", None, None, {"k": 2}, None, None, "K"),
    ]
    spec = BoxOfficeSpec(columns=tuple(f.name for f in schema.fields), measures=())
    out = merge_feeds(spark.createDataFrame(rows, schema), spec).collect()
    assert len(out) == 1
    r = out[0]
    assert r["odd name.x"] == "left" and r.tags == ["x"] and r.props == {"k": 2} and r.info.a == 1
    assert (r.multiMovieYn, r.repNationCd) == ("Y", "K")


def test_typed_measures_sum_like_text(spark, golden):
    typed = golden.select(
        "load_dt", "areaCd", "movieCd", "title",
        F.col("rank").cast("bigint").alias("rank"),
        F.col("salesAmt").try_cast("decimal(20,2)").alias("salesAmt"),
        F.col("audiCnt").cast("bigint").alias("audiCnt"),
        "multiMovieYn", "repNationCd",
    )
    text = {r.multiMovieYn: (r.sum_rank, r.sum_salesAmt) for r in summarize_by(merge_feeds(golden, SPEC), "multiMovieYn", SPEC).collect()}
    nums = {r.multiMovieYn: (r.sum_rank, r.sum_salesAmt) for r in summarize_by(merge_feeds(typed, SPEC), "multiMovieYn", SPEC).collect()}
    assert nums == text
    coerced = coerce_measures(typed, ["rank", "salesAmt"]).collect()
    assert {str(r.salesAmt) for r in coerced if r.movieCd == "m1"} == {"100.00", "999.00"}


def test_numbers_of_any_length_count_in_sums(spark):
    # Made-up sales beyond what the exact decimal holds.
    long = "1" + "0" * 23
    df = spark.createDataFrame([("a", long), ("a", "5"), ("b", "0.00000025"), ("c", "x")], "k string, v string")
    assert {r.k: r.sum_v for r in sum_measures(df, ["k"], ["v"]).collect()} == {"a": 1e23 + 5, "b": 2.5e-7, "c": None}
