"""Lenient parsing of the feed's text measures.

The feed delivers every measure as text, and a small share is dirty: NULL,
empty, padded, with thousands separators, full-width digits, exponents or
placeholders such as ``-`` and ``N/A``.  A value counts as a number only when,
after trimming spaces, it is an optional ``-``, ASCII digits, and optionally a
``.`` followed by ASCII digits.  Everything else is NULL.  The check is a
JVM-side regular expression, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional minus, ASCII digits, optional fraction; \z so that a trailing
# line break is not accepted the way Java's $ would accept it.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Published typed values (facts, coerced measures): two places, rounded half away from zero.
VALUE_TYPE = T.DecimalType(20, 2)

# Type used for exact sums: wide enough that summing never rounds a parsed
# value of the feed, cast to double only after the sum.
SUM_TYPE = T.DecimalType(28, 6)

# Numbers that do not fit SUM_TYPE: over 22 digits before the point, or over 6 after it.
LONG_NUMBER_PATTERN = r"^-?([0-9]{23,}(\.[0-9]+)?|[0-9]+\.[0-9]{7,})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal number; NULL input gives False."""
    return F.coalesce(F.trim(_col(c)).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(c: str | Column, dtype: T.DataType = SUM_TYPE) -> Column:
    """Parse text leniently; anything that is not a plain number, or overflows ``dtype``, is NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast(dtype))


def measure_value(df: DataFrame, name: str, dtype: T.DataType = SUM_TYPE) -> Column:
    """A measure column of ``df`` as a number: text is parsed leniently, numbers are cast.

    Lets the same sums run on the raw text feed and on typed tables
    (decimal or integer measures) alike.
    """
    field = df.schema[name].dataType
    if isinstance(field, T.StringType):
        return parse_number(F.col(name), dtype)
    if isinstance(field, T.NumericType):
        return F.col(name).try_cast(dtype)
    raise TypeError(f"measure {name} has unsupported type {field.simpleString()}")


def long_measure_value(df: DataFrame, name: str) -> Column:
    """A measure's value as double where ``SUM_TYPE`` cannot hold it exactly, else NULL."""
    if not isinstance(df.schema[name].dataType, T.StringType):
        return F.when(F.col(name).try_cast(SUM_TYPE).isNull(), F.col(name).cast("double"))
    trimmed = F.trim(F.col(name))
    return F.when((F.length(trimmed) > 8) & trimmed.rlike(LONG_NUMBER_PATTERN), trimmed.try_cast("double"))


def classify_text(c: str | Column) -> Column:
    """'null', 'empty' (only spaces), 'bad' (does not parse) or 'ok'."""
    col = _col(c)
    trimmed = F.trim(col)
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(trimmed == "", F.lit("empty"))
        .when(trimmed.rlike(NUMBER_PATTERN), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )


def nvl(a: str | Column, b: str | Column) -> Column:
    """First non-NULL of two values; zero and the empty string are values."""
    return F.coalesce(_col(a), _col(b))


def coerce_measures(
    df: DataFrame,
    measures: Iterable[str],
    dtype: T.DataType = VALUE_TYPE,
    strict: bool = False,
) -> DataFrame:
    """Replace each text measure by its number.

    Lenient mode turns anything that does not parse into NULL.  Strict mode
    fails the job on the first non-NULL value that does not parse (or does not
    fit ``dtype``), naming the column and the value.
    """
    measures = list(measures)
    out = []
    for name in df.columns:
        if name not in measures:
            out.append(F.col(name))
            continue
        parsed = measure_value(df, name, dtype)
        if strict:
            raw = F.col(name)
            parsed = F.when(
                raw.isNotNull() & parsed.isNull(),
                F.raise_error(F.concat(F.lit(f"malformed value in {name}: '"), raw, F.lit("'"))),
            ).otherwise(parsed).cast(dtype)
        out.append(parsed.alias(name))
    return df.select(*out)
