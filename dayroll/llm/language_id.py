"""Naming the language of texts by the n-grams that languages have in common.

Learning counts the n-grams (of ``N`` bytes) in the texts of each language.  A
language contains an n-gram if it is not much rarer there than in the language
that uses it most, so a few words of another language don't matter.

The filter is a Bloom filter for all languages at once: each of its cells holds
one bit for every language.  Combining the few cells of an n-gram gives all the
languages that contain it.  A text is given to the language with the largest
share of its n-grams, after taking off what chance alone would find in a
language's bits.

The filter grows with the n-grams learned.  It is built and stored in segments;
a pass over the texts loads as many as fit ``PASS_BYTES``, and later passes add
the others.

Odd input: a null text, or one without a letter, is ``und``, with score 0.
Texts without a known n-gram get the language with most n-grams learned, also
with score 0; so do ties.  If no text has a language, all are ``und``.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayroll.llm.files import create, open_file
from dayroll.llm.scans import whole_partitions
from dayroll.llm.storage import map_batches, stored, table
from dayroll.llm.words import byte_buffer, mix, replaced, sliced
from dayroll.session import run_root

N = 4
RARER = 8.0  # a language contains an n-gram unless it is so many times rarer there than elsewhere
CELLS = 1 << 20  # of a segment
GRAMS = CELLS // 8  # of a segment, on average
LOOKUPS = 4
PASS_BYTES = 64 << 20
PIECE = 1 << 20
UNKNOWN = "und"

#: A-Z in lower case, other ASCII characters as blanks.  Byte 1 marks where a text begins and ends.
_LETTERS = np.array([c if c == 1 or c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256)], np.uint8)


def _marked(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and the ``text`` between marks, null if it has no letter."""
    marked = F.when(F.col("text").rlike(r"\p{L}"), F.concat(F.lit("\1\1"), "text", F.lit("\1")))
    return docs.select(*columns, marked.alias("text"))


def _grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of all texts and the text of each, a piece of at most ``PIECE`` bytes at a time."""
    data, offsets = byte_buffer(column)
    for start in range(0, len(data), PIECE):
        piece = _LETTERS[data[start : start + PIECE + N - 1]]
        kept = np.flatnonzero((piece != 32) | (np.append(np.uint8(0), piece[:-1]) != 32))
        letters = piece[kept].astype(np.uint64)
        many = len(letters) - N + 1
        if many < 1:
            continue
        text = np.searchsorted(offsets, kept + start, side="right") - 1
        grams = np.zeros(many, np.uint64)
        for i in range(N):
            grams = grams << np.uint64(8) | letters[i : i + many]
        inside = (text[:many] == text[N - 1 :]) & (kept[:many] < PIECE)
        yield grams[inside], text[:many][inside]


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the texts of each language: lang, gram, n."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, parts, size = {}, [], 0

        def told() -> Iterator[pa.RecordBatch]:
            grams, counts = merged(parts)
            langs = pa.array(list(names)).take(pa.array(grams >> np.uint64(8 * N)))
            yield from pa.table({"lang": langs, "gram": (grams & np.uint64((1 << 8 * N) - 1)).astype(np.int64), "n": counts}).to_batches()

        for batch in sliced(batches):
            codes = np.array([names.setdefault(lang, len(names)) for lang in batch.column("lang").to_pylist()], np.uint64)
            for grams, text in _grams(batch.column("text")):
                parts.append(np.unique(grams | codes[text] << np.uint64(8 * N), return_counts=True))
                size += len(parts[-1][0])
            if size > 4_000_000:
                parts = [merged(parts)]
                if len(parts[0][0]) > 2_000_000:
                    yield from told()
                    parts = []
                size = sum(len(grams) for grams, _ in parts)
        if parts:
            yield from told()

    counted = map_batches(_marked(docs.where("lang is not null"), "lang"), count, "lang string, gram bigint, n bigint")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _segment(gram: Column | np.ndarray, segments: int) -> Column | np.ndarray:
    """The segment of an n-gram, by the same sum for a Spark column and a NumPy array."""
    return gram * 1_640_531_527 % (1 << 32) % 1_000_003 % segments


def _cells(grams: np.ndarray) -> Iterator[np.ndarray]:
    """The cells of each n-gram in its segment, one after the other."""
    hashes = mix(grams.astype(np.uint64))
    step = hashes >> np.uint64(32) | np.uint64(1)
    for i in range(LOOKUPS):
        yield ((hashes + np.uint64(i) * step) & np.uint64(CELLS - 1)).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilter:
    """What was learned: the stored segments of the filter, and for each language how it reads them."""

    languages: list[str]  # those with most n-grams first
    chance: list[float]  # the share of unknown n-grams that each language's bits hold by accident
    folder: str
    files: list[str]  # of each segment


def learn_languages(docs: DataFrame) -> LanguageFilter:
    """Learn the languages of the texts whose ``lang`` is not null."""
    spark = docs.sparkSession
    counts = stored(count_grams(docs), "language-grams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "lang").collect()  # a row for each language
    if not totals:
        return LanguageFilter([], [], "", [])
    known = spark.createDataFrame([(row.lang, i, row.total) for i, row in enumerate(totals)], "lang string, bit int, total bigint")
    uses = counts.join(F.broadcast(known), "lang").select("gram", F.struct("bit", (F.col("n") / F.col("total")).alias("share")).alias("use"))
    uses = uses.groupBy("gram").agg(F.max("use.share").alias("most"), F.collect_list("use").alias("uses"))  # one for each language
    contained = stored(uses.select("gram", F.expr(f"filter(uses, u -> u.share * {RARER} >= most).bit").alias("bits")), "language-sets")
    segments = -(-contained.count() // GRAMS)
    width = -(-len(totals) // 8)
    folder = run_root(spark, "language-filter")

    def build(rows: pa.Table) -> pa.Table:
        rows, out = rows.combine_chunks(), []
        for segment in pc.unique(rows.column("segment")).to_pylist():
            here = rows.filter(pc.equal(rows.column("segment"), segment)).combine_chunks()
            lists = here.column("bits").combine_chunks()
            bits = lists.flatten().to_numpy()
            grams = np.repeat(here.column("gram").to_numpy(), lists.value_lengths().to_numpy())
            masks = np.zeros((CELLS, width), np.uint8)
            for cells in _cells(grams):
                np.bitwise_or.at(masks, (cells, bits // 8), (1 << bits % 8).astype(np.uint8))
            name, file = create(folder, f"segment-{segment}", ".bits")
            with file:
                file.write(masks.tobytes())
            filled = [float((masks[:, bit // 8] >> bit % 8 & 1).mean()) for bit in range(len(totals))]
            out.append({"segment": segment, "file": name, "chance": [share**LOOKUPS for share in filled]})
        return pa.Table.from_pylist(out)

    dealt = contained.select(_segment(F.col("gram"), segments).alias("segment"), "gram", "bits").repartition(segments, "segment")
    built = stored(dealt.mapInArrow(whole_partitions(build), "segment bigint, file string, chance array<double>"), "language-segments")
    parts = built.orderBy("segment").collect()  # a row for each segment
    chance = np.mean([row.chance for row in parts], axis=0).tolist()
    return LanguageFilter([row.lang for row in totals], chance, folder, [row.file for row in parts])


@functools.lru_cache(maxsize=1)
def _load(folder: str, files: tuple[str, ...], width: int) -> np.ndarray:
    """The segments of a pass, once for all tasks of a Python worker."""
    masks = np.empty((len(files), CELLS, width), np.uint8)
    for i, name in enumerate(files):
        with open_file(folder, name) as file:
            masks[i] = np.frombuffer(file.read(CELLS * width), np.uint8).reshape(CELLS, width)
    return masks


def name_languages(docs: DataFrame, known: LanguageFilter, *columns: str) -> DataFrame:
    """``columns`` of each row with ``lang_pred`` and ``score``, the language of its ``text`` and that language's share of its n-grams."""
    many, width = len(known.languages), -(-len(known.languages) // 8)
    texts = _marked(docs, *columns).withColumns({"_n": F.lit(0).cast("bigint"), "_hits": F.array_repeat(F.lit(0).cast("bigint"), many)})
    at_once = max(1, PASS_BYTES // (CELLS * max(width, 1)))

    def add(first: int):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            masks = _load(known.folder, tuple(known.files[first : first + at_once]), width)
            for batch in sliced(batches):
                total = np.array(batch.column("_n").to_pylist(), np.int64)
                hits = np.array(batch.column("_hits").to_pylist(), np.int64).reshape(-1, many)
                for grams, text in _grams(batch.column("text")):
                    segment = _segment(grams.astype(np.int64), len(known.files)) - first
                    here = (segment >= 0) & (segment < len(masks))
                    grams, text, segment = grams[here], text[here], segment[here]
                    if not len(grams):
                        continue
                    found = np.full((len(grams), width), 255, np.uint8)
                    for cells in _cells(grams):
                        found &= masks[segment, cells]
                    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
                    bits = np.unpackbits(found, axis=1, count=many, bitorder="little")
                    hits[text[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
                    total[text[starts]] += np.diff(np.append(starts, len(text)))
                yield replaced(batch, _n=total, _hits=list(hits))

        return count

    for first in range(0, len(known.files), at_once):
        if first:
            texts = stored(texts, "language-hits")
        texts = map_batches(texts, add(first), texts.schema)
    chance = F.array(*map(F.lit, known.chance)).cast("array<double>")
    shares = F.zip_with("_hits", chance, lambda hits, by_chance: F.greatest(
        (F.coalesce(F.try_divide(hits, F.col("_n")), F.lit(0)) - by_chance) / (1 - by_chance), F.lit(0.0)))
    texts = texts.withColumn("_shares", shares).withColumn("_best", F.array_max("_shares"))
    best = F.element_at(F.array(*map(F.lit, known.languages)).cast("array<string>"), F.array_position("_shares", F.col("_best")).cast("int"))
    named = F.col("text").isNotNull() & F.lit(many > 0)
    return texts.select(
        *columns, F.when(named, best).otherwise(UNKNOWN).alias("lang_pred"), F.when(named, F.col("_best")).otherwise(0.0).alias("score")
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    Returns doc_id, held_out (the document was not learned from), lang_pred and score.
    """
    docs = table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return name_languages(docs, learn_languages(docs.where("not held_out")), "doc_id", "held_out")
