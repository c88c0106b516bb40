"""Quality rules whose limits follow the data.

Each text is measured in five ways.  Texts that pass two fixed base rules feed
quantile sketches, one for each measure, language and source.  Sketches merge,
so those of a language and of everything need no further look at the texts.  A
text is kept if none of its measures lies beyond its group's usual range: the
quartiles, widened by a few times their distance.

The quartiles of a group are mixed with those of its language, and these with
those of everything.  The share of the group's own grows smoothly with its
texts, so the stranger a source is, the more texts it takes to bear it out.

Odd input: a null or empty text has no words and fails the base rules; null
languages and sources are groups of their own; an empty table gives an empty
one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayroll.llm.storage import stored, table
from dayroll.llm.words import BLANKS, count_chars, word_array

LEAST_WORDS = 50
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: For each measure of a text: its value, the least distance of the quartiles
#: that counts (a measure on which most texts agree would have none), and
#: whether low values are unusual, too.
MEASURES: dict[str, tuple[str, float, bool]] = {
    "symbols_per_word": ("try_divide(n_symbols, n_words)", 0.02, False),
    "capitals_per_char": ("try_divide(n_capitals, word_chars)", 0.02, False),
    "chars_per_word": ("try_divide(word_chars, n_words)", 0.4, True),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.1, False),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.1, False),
}
REACH = 4.0  # quartile distances beyond the quartiles
TRUST = 10.0  # each further so many texts leave the wider group 1/e of its share in the quartiles


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in windows of three that the text has twice or more.

    The hash of each window and its place are packed into one number; sorted,
    equal windows are neighbours.  A long text leaves few bits for the hash, so
    neighbours with equal ones are compared by their words' full hashes.
    """
    docs = docs.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    docs = docs.withColumn("_bits", F.length(F.bin(F.size("_hashes"))))
    windows = """
        if(size(_hashes) < 3, cast(array() as array<bigint>), transform(sequence(0, size(_hashes) - 3), i ->
            shiftleft(xxhash64(_hashes[i], _hashes[i + 1], _hashes[i + 2]), _bits) | cast(i as bigint)))"""
    docs = docs.withColumn("_windows", F.sort_array(F.expr(windows)))
    def equal(other: str) -> str:
        places = (f"cast({w} & (shiftleft(1L, _bits) - 1) as int)" for w in ("w", other))
        mine, its = (", ".join(f"_hashes[{place} + {k}]" for k in range(3)) for place in places)
        return f"if(shiftright(w, _bits) = shiftright({other}, _bits), array({mine}) = array({its}), false)"

    again = f"filter(_windows, (w, i) -> {equal('get(_windows, i - 1)')} or {equal('get(_windows, i + 1)')})"
    docs = docs.withColumn("_again", F.expr(f"transform({again}, w -> w & (shiftleft(1L, _bits) - 1))"))
    covered = "size(array_union(_again, array_union(transform(_again, p -> p + 1), transform(_again, p -> p + 2))))"
    return docs.withColumn("n_repeat_words", F.expr(covered).cast("bigint"))


def measure(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by counts of its parts, and say whether it fails the base rules."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumn("_words", word_array(F.col("text")))
    docs = docs.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""))
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": (F.char_length(text) - count_chars(text, BLANKS)).cast("bigint"),
        "n_symbols": count_chars(text, SYMBOLS).cast("bigint"),
        "n_capitals": count_chars(text, CAPITALS).cast("bigint"),
        "n_lines": F.size("_lines").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
    })
    docs = _repeated_words(docs)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return docs.withColumn("base_failed", failed).drop("text", "_words", "_lines", "_hashes", "_bits", "_windows", "_again")


def thresholds(measured: DataFrame) -> DataFrame:
    """The usual range of each measure for every language and source: lang, source, and low_ and high_ of each."""
    names = list(MEASURES)
    groups = measured.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.expr(value)).alias(name) for name, (value, _, _) in MEASURES.items())
    )
    groups = stored(groups, "sketches")

    def merged(level: str, *by: str) -> DataFrame:
        return groups.groupBy(*(F.col(c).alias(f"{level}_{c}") for c in by)).agg(
            F.sum("n").alias(f"{level}_n"), *(F.kll_merge_agg_double(m).alias(f"{level}_{m}") for m in names)
        )

    joined = groups.join(merged("lang", "lang"), F.col("lang").eqNullSafe(F.col("lang_lang")))
    everything = merged("all").first()  # one row of small sketches
    joined = joined.withColumns({f"all_{m}": F.lit(everything[f"all_{m}"]).cast("binary") for m in names})

    def quantile(name: str, share: float) -> Column:
        mixed = F.kll_sketch_get_quantile_double(f"all_{name}", F.lit(share))
        for level in ("lang_", ""):
            own = F.kll_sketch_get_quantile_double(f"{level}{name}", F.lit(share))
            mixed = own + (mixed - own) * F.exp(-F.col(f"{level}n") / TRUST)
        return mixed

    ranges = []
    for name, (_, least, both) in MEASURES.items():
        low, high = quantile(name, 0.25), quantile(name, 0.75)
        reach = REACH * F.greatest(high - low, F.lit(least))
        ranges.append((high + reach).alias(f"high_{name}"))
        if both:
            ranges.append((low - reach).alias(f"low_{name}"))
    return joined.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *ranges)


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``kept``: the text passes the base rules and lies within its group's limits."""
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    usual = F.lit(True)
    for name, (value, _, both) in MEASURES.items():
        usual &= F.expr(value) <= F.col(f"high_{name}")
        if both:
            usual &= F.expr(value) >= F.col(f"low_{name}")
    kept = ~F.col("base_failed") & F.coalesce(usual, F.lit(False))
    return measured.join(limits, same, "left").withColumn("kept", kept).drop(*limits.columns)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for every document: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept."""
    docs = table(spark, base_dir, "documents").select("doc_id", "lang", "source", "text")
    measured = stored(measure(docs), "measures")
    return judge(measured, thresholds(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
