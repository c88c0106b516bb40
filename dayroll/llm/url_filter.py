"""Judging pages by their URLs, before anything is fetched or parsed.

Rules name hosts, with a path if need be, and settle the URLs they fit.  All
URLs that rules allow teach one character model, all those that they block
another; each further URL goes to the model under which it is likelier.

The models are Markov models of variable order.  The chance of a character
after its context is mixed from contexts of all lengths up to ``ORDER - 1``,
each counting by how often it was seen, so a rare context defers to a shorter
one.  The counts are a table with a row for each context seen, which grows with
the URLs; a URL finds those of its own contexts by a join.

The difference of the two log-likelihoods is divided by the URL's length.  It
is calibrated by the URLs with a rule: the verdict changes half-way between the
medians of those allowed and of those blocked.

Odd input: a null URL, or one without "://", has an empty host and path, fits
no rule and is allowed for want of evidence, as is every URL if no rule allows,
or none blocks, any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayroll.llm.storage import stored, table

#: Host and path prefix of each rule with its verdict; the longest that fits wins.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
ORDER = 5
MIXED = 4.0  # a context counts as much as the shorter ones when seen this often
UNIT = 1e-9  # log-likelihoods are added up in whole units, so that their order does not matter


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without "://"."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(urls: DataFrame, start: int) -> DataFrame:
    """``_id``, verdict and ``gram``, the ORDER characters that end at each place of host and path from ``start`` on.

    Place 0 is the start, which counts as a character of its own.
    """
    urls = urls.select("_id", "verdict", F.concat("host", "path").alias("_url")).where("_url <> ''")
    urls = urls.withColumn("_padded", F.concat(F.lit("^" * ORDER), F.col("_url")))
    grams = F.expr(f"transform(sequence({start}, length(_url)), i -> substring(_padded, i + 1, {ORDER}))")
    return urls.select("_id", "verdict", F.explode(grams).alias("gram"))


def _ratios(urls: DataFrame) -> DataFrame:
    """Each ``gram`` of the URLs with the ``ratio`` of its last character's chances: the log of allowed to blocked, in units."""
    verdicts = ("allow", "block")
    whole = _grams(urls, 0).groupBy("gram").agg(*(F.count_if(F.col("verdict") == v).alias(v) for v in verdicts))
    parts = whole.select(F.explode(F.expr(f"transform(sequence(1, {ORDER}), n -> substring(gram, n))")).alias("gram"), *verdicts)
    seen = stored(parts.groupBy("gram").agg(*(F.sum(v).alias(v) for v in verdicts)), "url-grams")

    context = seen.select(F.col("gram").alias("_context"), *(F.col(v).alias(f"{v}_context") for v in verdicts))
    seen = stored(seen.where("length(gram) > 1").join(context, F.expr("left(gram, length(gram) - 1) = _context")), "url-contexts")
    chances = None
    for n in range(2, ORDER + 1):
        longer = seen.where(F.length("gram") == n)
        if chances is None:
            longer = longer.withColumns({f"{v}_shorter": F.lit(1 / 128) for v in verdicts})
        else:
            longer = longer.join(chances, F.expr("substring(gram, 2) = _shorter"))
        chance = {v: (F.col(v) + MIXED * F.col(f"{v}_shorter")) / (F.col(f"{v}_context") + MIXED) for v in verdicts}
        chances = longer.select(F.col("gram").alias("_shorter"), *(c.alias(f"{v}_shorter") for v, c in chance.items()))
    ratio = F.round(F.log(F.col("allow_shorter") / F.col("block_shorter")) / UNIT).cast("bigint")
    return stored(chances.select(F.col("_shorter").alias("gram"), ratio.alias("ratio")), "url-ratios")


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Add host, path, rule, verdict and ``score`` (of host and path, above 0 if they look allowed) to each row with a ``url``."""
    host, path = split_url(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    pages = pages.withColumn("_rule", rule_for(F.col("host"), F.col("path"), rules))
    pages = pages.withColumns({"rule": F.col("_rule.rule"), "verdict": F.col("_rule.verdict")}).drop("_rule")
    pages = stored(pages.withColumn("_id", F.monotonically_increasing_id()), "urls")

    sums = _grams(pages, 1).join(_ratios(pages), "gram").groupBy("_id").agg((F.sum("ratio") * UNIT).alias("score"))
    score = F.col("score") / F.length(F.concat("host", "path"))
    scored = stored(pages.join(sums, "_id", "left").withColumn("score", score).drop("_id"), "url-scores")

    def median(verdict: str) -> Column:
        return F.percentile_approx(F.when(F.col("verdict") == verdict, F.col("score")), 0.5, 10_000)

    change = scored.where("rule is not null").agg(((median("allow") + median("block")) / 2).alias("change")).first()["change"]
    score = F.col("score") - F.lit(change)
    verdict = F.coalesce("verdict", F.when(score < 0, "block").otherwise("allow"))
    return scored.withColumns({"score": score, "verdict": verdict})


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the URL of every page: page_id, host, path, rule, verdict and score."""
    return judge_urls(table(spark, base_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )
