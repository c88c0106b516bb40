"""The merge against a brute-force statement of its rules on generated feeds."""

from collections import Counter
from functools import partial

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayroll.operators.merge import merge_feeds, merge_feeds_full_outer
from dayroll.operators.summaries import add_parts, merged_pair_parts, sum_measures
from dayroll.spec import BoxOfficeSpec

COLS = ("load_dt", "areaCd", "movieCd", "v", "w", "multiMovieYn", "repNationCd")
SPEC = BoxOfficeSpec(columns=COLS, measures=())
SCHEMA = T.StructType(
    [T.StructField("load_dt", T.IntegerType()), T.StructField("areaCd", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in COLS[2:]]
)

rows = st.tuples(
    st.sampled_from([1, 2]),
    st.sampled_from(["A", "B"]),
    st.sampled_from(["m1", "m2", "m1 ", None]),
    st.sampled_from(["1", "2", None]),
    st.sampled_from(["x", None]),
    st.sampled_from(["Y", "N", "y", None]),
    st.sampled_from(["K", "F", None]),
)


def brute_force(feed):
    left = [r for r in feed if r[6] is None]
    right = [r for r in feed if r[5] is None]
    out = []
    matched_left, matched_right = set(), set()
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            if a[2] is not None and (a[0], a[1], a[2]) == (b[0], b[1], b[2]):
                out.append(tuple(x if x is not None else y for x, y in zip(a, b)))
                matched_left.add(i)
                matched_right.add(j)
    out += [a for i, a in enumerate(left) if i not in matched_left]
    out += [b for j, b in enumerate(right) if j not in matched_right]
    return Counter(out)


@settings(max_examples=25, deadline=None)
@given(st.lists(rows, max_size=14))
def test_merge_matches_brute_force(spark, feed):
    df = spark.createDataFrame(feed, SCHEMA)
    expected = brute_force(feed)
    for merge in (merge_feeds, merge_feeds_full_outer, partial(merge_feeds, in_place=True)):
        got = Counter(tuple(r) for r in merge(df, SPEC).collect())
        assert got == expected


numbers = st.sampled_from(["1", "2.5", "-3", "n/a", "123456789012345678901234567890", None])
measured = st.tuples(*[rows.map(lambda r, i=i: r[i]) for i in range(3)], numbers, numbers, *[rows.map(lambda r, i=i: r[i]) for i in (5, 6)])


@settings(max_examples=25, deadline=None)
@given(st.lists(measured, max_size=14))
def test_sums_without_the_merge_match_those_of_merged_rows(spark, feed):
    merged = spark.createDataFrame(list(brute_force(feed).elements()), SCHEMA)
    for by in (["load_dt"], ["load_dt", "areaCd"]):
        group = [*by, "multiMovieYn", "repNationCd"]
        parts = merged_pair_parts(spark.createDataFrame(feed, SCHEMA), SPEC, by, ["v", "w"])
        got, expected = add_parts(parts, group, ["v", "w"]), sum_measures(merged, group, ["v", "w"])
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_sums_of_a_key_delivered_very_often(spark):
    """A key with a hundred thousand rows on each side would merge into ten thousand million."""
    n = 100_000
    left = spark.range(n).select(F.lit("2").alias("v"), F.when(F.col("id") < 10, "5").alias("w"), F.lit("Y").alias("multiMovieYn"), F.lit(None).cast("string").alias("repNationCd"))
    right = spark.range(n).select(F.lit("9").alias("v"), F.lit("1").alias("w"), F.lit(None).cast("string").alias("multiMovieYn"), F.lit("K").alias("repNationCd"))
    feed = left.union(right).select(F.lit(1).alias("load_dt"), F.lit("A").alias("areaCd"), F.lit("m").alias("movieCd"), "*")
    (row,) = add_parts(merged_pair_parts(feed, SPEC, measures=["v", "w"]), ["multiMovieYn", "repNationCd"], ["v", "w"]).collect()
    assert tuple(row) == ("Y", "K", 2.0 * n * n, 50.0 * n + (n - 10.0) * n)
