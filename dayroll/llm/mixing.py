"""Mixing sources to target shares of words by entropy balancing.

Each document gets a rate, the expected number of its copies in the mix.
Among all rates that meet the sources' word targets, the ones wanted are the
closest to 1 in relative entropy, weighted by words, that also keep each
language near the words it had: changing the sources alone would shift the
languages with them.  The source targets bind; a language may miss its words, at a
cost that grows with the square of the gap.

Such rates are exponentials of a source's multiplier plus a language's.  Newton
steps on the convex dual problem find them, in turn for all languages and for all
sources.  A step needs only the words of each source in each language, so the
documents are read once, and sums of whole numbers make it repeatable.

Rates become whole copies by counting along the documents of a source from
long to short: the number of copies up to each place is the sum of the rates,
rounded.  What is then left to the target is made up with short documents.
Running numbers come from sums over small strata, so no source, however
large, is ever sorted or counted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayroll.llm.storage import stored, table
from dayroll.llm.words import word_array

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
BUCKETS = 64  # strata of a source for each class of sizes
NEWTON_STEPS = 8
PARTS = 1 << 20  # rates are added up in whole parts
SLACK = 0.1  # how freely languages may miss their words: 0 binds them


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source of ``sizes`` (source, size) should give: source, source_size, target.

    Sources in order of code points, null last, weigh 1, 2, 3, repeating, and
    share all words by weight.  A target stops at three times the source's
    words; the excess goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # a row for each source
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((rank - 1) % len(WEIGHTS) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", MOST_COPIES * F.col("source_size"))
    # in order of most / weight, the sources that stop come first; the level is what the others get for each weight
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "source")
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after)
    sources = sources.withColumn("level", level)
    level = F.max(F.when(F.col("most") / F.col("weight") >= F.col("level"), F.col("level"))).over(everything)
    target = F.least(F.col("most").cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def document_rates(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """The rate of each source and language of ``sizes``: source, lang, source_size, target, rate (0 to 3)."""
    cells = sizes.groupBy("source", "lang").agg(F.sum("size").alias("words"))
    targets = targets.withColumnRenamed("source", "_source")
    cells = cells.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    cells = cells.withColumns({
        "by_source": F.when((F.col("source_size") > 0) & (F.col("target") > 0), F.ln(F.col("target") / F.col("source_size"))),
        "by_lang": F.lit(0.0),
    })
    free = F.exp(F.col("by_source") + F.col("by_lang"))
    rate = F.coalesce(F.least(free, F.lit(float(MOST_COPIES))), F.lit(0.0))

    def total(value: Column, group: str) -> Column:
        return F.sum(F.round(1000 * value).cast("decimal(38,0)")).over(Window.partitionBy(group)).cast("double") / 1000

    def step(group: str, wanted: Column, slack: Column) -> Column:
        """One Newton step, of 1 at most, towards ``wanted`` words; only rates below the limit can give way."""
        taken = F.col("words") * rate
        gap = wanted - total(taken, group) - slack * F.col(f"by_{group}")
        slope = total(F.when(free < MOST_COPIES, taken).otherwise(0), group) + slack
        return F.col(f"by_{group}") + F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce(F.try_divide(gap, slope), F.lit(0.0))))

    for _ in range(NEWTON_STEPS):
        words = total(F.col("words"), "lang")
        cells = cells.withColumn("by_lang", step("lang", words, SLACK * words))
        cells = stored(cells.withColumn("by_source", step("source", F.col("target"), F.lit(0.0))), "rates")
    # A source that is wanted as often as can be has no choice left.
    full = F.col("target") >= MOST_COPIES * F.col("source_size")
    rate = F.when(full & (F.col("words") > 0), float(MOST_COPIES)).otherwise(rate)
    return cells.select("source", "lang", "source_size", "target", rate.alias("rate"))


def _running(rows: DataFrame, value: Column, longest_first: bool) -> DataFrame:
    """Add ``_sum``: ``value`` summed over the rows of a source up to this one, by size class, then at random."""
    strata = ["source", "_class", "_bucket"]
    by_size = F.col("_class").desc() if longest_first else F.col("_class").asc()
    rows = rows.withColumn("_value", value)
    sums = rows.groupBy(*strata).agg(F.sum("_value").alias("_all"))
    before = Window.partitionBy("source").orderBy(by_size, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*(F.col(c).alias(f"{c}2") for c in strata), F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_before"))
    same = [F.col(c).eqNullSafe(F.col(f"{c}2")) for c in strata]
    inside = Window.partitionBy(*strata).orderBy(F.xxhash64("doc_id", "size", F.lit(7)), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_inside", F.sum("_value").over(inside)).join(sums, same)
    return rows.withColumn("_sum", F.col("_before") + F.col("_inside")).drop("_value", "_inside", "_before", *(f"{c}2" for c in strata))


def mix_sources(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Copies of each row of ``sizes`` (doc_id, source, size, perhaps lang) that bring the sources to their ``targets``.

    Adds source_size, target and ``copies`` (0 to 3).  The words taken from a
    source differ from its target by less than a document, if it has short
    ones to fill the gap.  Nulls are a source of their own; a document without
    words counts for nothing.  The same rows always give the same copies.
    """
    given = sizes.columns
    sizes = sizes if "lang" in given else sizes.withColumn("lang", F.lit(None).cast("string"))
    rates = document_rates(sizes, targets).withColumnsRenamed({"source": "_source", "lang": "_lang"})
    rows = sizes.join(rates, F.col("source").eqNullSafe(F.col("_source")) & F.col("lang").eqNullSafe(F.col("_lang")))
    rows = rows.select(*given, "source_size", "target", F.round(F.col("rate") * PARTS).cast("bigint").alias("_rate"))
    rows = rows.withColumns({
        "_class": F.floor(2 * F.log2(F.greatest("size", F.lit(1)))).cast("int"),
        "_bucket": F.pmod(F.xxhash64("doc_id", "size"), F.lit(BUCKETS)).cast("int"),
    })
    rows = _running(rows, F.col("_rate"), longest_first=True)
    copies = F.floor(F.col("_sum") / PARTS + 0.5) - F.floor((F.col("_sum") - F.col("_rate")) / PARTS + 0.5)
    rows = stored(rows.withColumn("copies", F.least(copies, F.lit(MOST_COPIES)).cast("int")).drop("_sum"), "copies")

    left = rows.groupBy(F.col("source").alias("_source")).agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("_left"))
    rows = rows.join(left, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    change = F.signum("_left").cast("int")
    can = (F.col("copies") + change).between(0, MOST_COPIES) & (F.col("size") > 0)
    rows = _running(rows, F.when(can, F.col("size")).otherwise(0), longest_first=False)
    copies = F.col("copies") + F.when(can & (F.col("_sum") <= F.abs("_left")), change).otherwise(0)
    return rows.withColumn("copies", copies).drop("_class", "_bucket", "_rate", "_left", "_sum")


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, lang and size (words) of each document."""
    return docs.select("doc_id", "source", "lang", F.size(word_array(F.col("text"))).cast("bigint").alias("size"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Repeat or leave out documents so that the sources come to their targets.

    Rows with the same ``doc_id`` get the same number of copies.
    """
    sizes = stored(document_sizes(docs), "sizes")
    copies = mix_sources(sizes, source_targets(sizes)).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    copies = copies.where("_copies > 0").withColumnRenamed("doc_id", "_doc_id")
    repeated = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents: doc_id, size, source_size, target and taken (words, repeats counted)."""
    sizes = stored(document_sizes(table(spark, base_dir, "documents")), "sizes")
    mixed = mix_sources(sizes, source_targets(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
