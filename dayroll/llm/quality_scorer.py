"""A text quality classifier that needs no labelled texts.

A few heuristics vote on every text: good, poor, or no opinion.  None is
right always, but they overlap, so expectation-maximisation over the counts of
all combinations of votes tells how far each can be trusted, and how likely a
text with given votes is good.  These chances are the labels of a linear
scorer over hashed character trigrams, which also sees what no heuristic looks
at.

All texts count towards the heuristics' accuracies.  The scorer is fitted on
``SAMPLE`` texts at most, half of them likely good and half likely poor, taken
in the order of a hash of their ids; 4,096 weights need no more.

Odd input: a null or empty text, or one of fewer than three bytes, has a null
score and is not kept; in a table where all votes are alike, the likelier
class of their combination decides.  Rows equal in doc_id and text count once in
the sample.  Languages written without spaces get no opinion on their word lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayroll.llm.storage import map_batches, stored, table
from dayroll.llm.words import SPACED, count_chars, replaced, sliced, split_words, word_array

#: For each heuristic: what it looks at, up to where (or from where, if the
#: first limit is higher) a text is good, and from where it is poor.
HEURISTICS: dict[str, tuple[str, float, float]] = {
    "symbols per word": ("symbols / words", 0.02, 0.2),
    "marks per word": ("marks / words", 0.3, 0.6),
    "capitals per character": ("capitals / chars", 0.1, 0.3),
    "different words": ("different / least(words, 100)", 0.7, 0.35),
    "characters per word": ("if(unspaced, 3.0, abs(chars / words - 5.5))", 2.0, 4.5),
    "words per line": ("words / lines", 400.0, 4000.0),
}
#: A run of letters of scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, kana, Chinese characters.
UNSPACED = "[\\u0E00-\\u0FFF\\u1000-\\u109F\\u1780-\\u17FF\\u3040-\\u30FF\\u3400-\\u9FFF]{10}"
SAMPLE = 4_000
BINS = 1 << 12
N_FEATURES = BINS + 2


def mark() -> Column:
    """Tells rows apart, even those that share a doc_id."""
    return F.xxhash64("doc_id", "text")


def vote(docs: DataFrame) -> DataFrame:
    """doc_id, ``mark`` and ``votes`` of each text with words: a character for each heuristic, + (good), - (poor) or 0."""
    text = F.col("text")
    parts = docs.withColumn("_words", word_array(text)).where(F.size("_words") > 0).select(
        "doc_id", mark().alias("mark"), F.size("_words").cast("double").alias("words"), F.size(F.array_distinct("_words")).alias("different"),
        F.char_length(text).alias("chars"), count_chars(text, "#*$%&|<>_=~^{}[]\\").alias("symbols"),
        count_chars(text, "!?.,;:").alias("marks"), count_chars(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("capitals"),
        (count_chars(text, "\n") + 1).alias("lines"),
        F.when(F.char_length(text) >= 10 * F.size("_words"), text.rlike(UNSPACED)).otherwise(False).alias("unspaced"),
    )
    votes = []
    for value, good, poor in HEURISTICS.values():
        x = F.expr(value)
        is_good, is_poor = (x <= good, x >= poor) if good < poor else (x >= good, x <= poor)
        votes.append(F.when(is_good, "+").when(is_poor, "-").otherwise("0"))
    return parts.select("doc_id", "mark", F.concat(*votes).alias("votes"))


def chances_of_good(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The chance that a text is good for each combination of votes, by expectation-maximisation.

    Good texts are alike, but poor ones come in kinds that different
    heuristics see, so there is one class of good texts and one of poor texts
    for each heuristic.  Each class has its own table of how every heuristic
    votes on it; within a class, votes are taken to be independent.  At first a
    text is good if no heuristic finds it poor, and else of the kinds of those
    that do.
    """
    if not counts:
        return {}
    patterns = sorted(counts)
    n = np.array([counts[p] for p in patterns], float)
    votes = np.array([["+0-".index(v) for v in p] for p in patterns])
    poor = votes == 2
    classes = np.column_stack((~poor.any(1), poor / np.maximum(1, poor.sum(1, keepdims=True)))).astype(float)
    for _ in range(rounds):
        logs = []
        for weight in (classes * n[:, None]).T:
            tables = [np.bincount(v, weights=weight, minlength=3) + 0.1 for v in votes.T]
            logs.append(np.log(weight.sum() + 0.1) + sum(np.log(t / t.sum())[v] for t, v in zip(tables, votes.T)))
        logs = np.array(logs).T
        classes = np.exp(logs - logs.max(1, keepdims=True))
        classes /= classes.sum(1, keepdims=True)
    return dict(zip(patterns, classes[:, 0].tolist()))


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For 256 texts at a time: the share of each bin of hashed trigrams (of bytes), how unevenly
    they spread, and the share of words that repeat the one before.

    Texts without trigrams have zeros only.
    """
    words = split_words(texts, SPACED)
    data, offsets, first = words.data, words.offsets, words.first.tolist()
    again = np.concatenate(([False, False], words.hashes[1:] == words.hashes[:-1])).cumsum()
    wide = data.astype(np.uint32)
    bins = ((wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(2654435761)) >> 20
    for at in range(0, len(texts), 256):
        ends = offsets[at : at + 257].tolist()
        rows = np.zeros((len(ends) - 1, N_FEATURES), np.float32)
        for place, (row, start, end) in enumerate(zip(rows, ends[:-1], ends[1:]), at):
            if end - start > 2:
                row[:BINS] = np.bincount(bins[start : end - 2], minlength=BINS) / (end - start - 2)
                row[BINS] = np.sqrt(np.square(row).sum())
                n_words = first[place + 1] - first[place]
                if n_words > 1:
                    row[BINS + 1] = (again[first[place + 1]] - again[first[place] + 1]) / (n_words - 1)
        yield rows


def fit(rows: list[np.ndarray], chances: np.ndarray, rounds: int = 1000) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression on soft labels, by gradient descent with momentum."""
    x = np.array(rows, np.float32) if len(rows) else np.zeros((1, N_FEATURES), np.float32)
    y = np.asarray(chances, np.float32) if len(rows) else np.ones(1, np.float32)
    scale = 1 / np.sqrt(np.square(x).mean(0) + 1e-6)
    x *= scale
    weights, offset = np.zeros(N_FEATURES, np.float32), 0.0
    speed, speed0 = np.zeros(N_FEATURES, np.float32), 0.0
    step = 4.0 / float(np.square(x).sum(1).mean() + 1)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ weights + offset, -30, 30))) - y
        speed = 0.9 * speed - step * (x.T @ error / len(y) + 1e-4 * weights)
        speed0 = 0.9 * speed0 - step * float(error.mean())
        weights, offset = weights + speed, offset + speed0
    return weights * scale, offset


def train(docs: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Fit the scorer to the votes on ``docs`` (doc_id, text)."""
    votes = stored(vote(docs), "votes")
    chances = chances_of_good(dict(votes.groupBy("votes").count().collect()))
    rows = [(v, float(c)) for v, c in chances.items()]
    known = docs.sparkSession.createDataFrame(rows, "votes string, good double")
    labelled = votes.join(F.broadcast(known), "votes")  # a row for each combination, 729 at most
    order = F.xxhash64("doc_id")
    chosen = [labelled.where(half).orderBy(order, "doc_id").limit(sample // 2) for half in ("good >= 0.5", "good < 0.5")]
    chosen = stored(chosen[0].union(chosen[1]).select("mark", "good"), "sample").dropDuplicates(["mark"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = [row.astype(np.float16).tobytes() for part in features(batch.column("text")) for row in part]
            columns = [batch.column("mark"), pa.array(rows, pa.binary()), batch.column("good")]
            yield pa.RecordBatch.from_arrays(columns, names=["mark", "bins", "good"])

    texts = docs.select(mark().alias("mark"), "text").join(F.broadcast(chosen), "mark").select("mark", "text", "good")
    rows = map_batches(texts, count, "mark bigint, bins binary, good double").dropDuplicates(["mark"]).collect()  # ``sample`` at most
    rows.sort(key=lambda r: bytes(r["bins"]))
    return fit([np.frombuffer(r["bins"], np.float16) for r in rows], np.array([r["good"] for r in rows]))


def score_texts(docs: DataFrame, weights: np.ndarray, offset: float, name: str = "score") -> DataFrame:
    """Add a score to each text, as the column ``name``: above 0 if it is rather good."""
    shared = docs.sparkSession.sparkContext.broadcast((weights, offset))
    docs = docs.withColumn(name, F.lit(None).cast("double"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, offset = shared.value
        for batch in sliced(batches):
            scores = []
            for rows in features(batch.column("text")):
                scores += np.where(rows.any(axis=1), rows @ weights + offset, np.nan).tolist()
            yield replaced(batch, **{name: [None if x != x else x for x in scores]})

    return map_batches(docs, score, T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema]))


def keep_good(docs: DataFrame) -> DataFrame:
    """Train on the documents and drop those that the scorer rejects; all columns stay as they are."""
    name = "_".join(["score", *docs.columns])  # longer than any of them
    return score_texts(docs, *train(docs.select("doc_id", "text")), name).where(F.col(f"`{name}`") >= 0).select(docs.columns)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: doc_id, score and kept."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, *train(docs))
    return scored.select("doc_id", "score", F.coalesce(F.col("score") >= 0, F.lit(False)).alias("kept"))
