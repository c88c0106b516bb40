"""Column functions against plain-Python statements of their rules."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayroll.functions.dates import day_key, day_range, day_start, validate_day
from dayroll.functions.parsing import VALUE_TYPE, classify_text, parse_number

RULE = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def expected(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not RULE.fullmatch(t):
        return None
    value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 18 else None


ALPHABET = "0123456789-.,eE +\t\n０１２Na/"
texts = st.one_of(
    st.none(),
    st.text(alphabet=ALPHABET, max_size=12),
    st.from_regex(r"\A *-?[0-9]{1,6}(\.[0-9]{1,4})? *\Z"),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_number_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_number("v", VALUE_TYPE)).collect()]
    assert got == [expected(v) for v in values]


def test_classification_examples(spark):
    # Made-up dirty values of the kinds the feed delivers.
    rows = [(None,), ("",), ("   ",), ("1,234",), ("N/A",), ("-",), ("1e3",), ("１２",), (" 12 ",), ("-3.5",), ("12.",), (".5",), ("7\n",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(classify_text("v")).collect()]
    assert got == ["null", "empty", "empty", "bad", "bad", "bad", "bad", "bad", "ok", "ok", "bad", "bad", "bad"]


def test_day_keys_are_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        ts = dt.datetime(2024, 3, 19, 23, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts, 20240318)], T.StructType([
            T.StructField("ts", T.TimestampType()), T.StructField("d", T.IntegerType())]))
        r = df.select(day_key("ts").alias("k"), F.unix_micros(day_start("d")).alias("s")).collect()[0]
        assert r.k == 20240319
        assert r.s == int(dt.datetime(2024, 3, 18, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_day_validation():
    assert validate_day("20240229") == 20240229
    for bad in ("20230229", "2024-03-01", "2024031", "abcdefgh"):
        with pytest.raises(ValueError):
            validate_day(bad)
    assert day_range(20240228, 20240302) == [20240228, 20240229, 20240301, 20240302]
