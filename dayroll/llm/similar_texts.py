"""Texts that share most of their word shingles, found by searching groups of texts.

The set of a text is its distinct shingles of five words (A-Z in lower case,
words are what stands between blanks); a text of fewer words has its whole
sequence as one shingle.  Two texts are linked if their sets have a Jaccard
similarity of at least 0.75.

1. Texts with equal sets are one *class*, represented by its smallest doc_id.
2. Classes are put into groups of similar sets: those with an equal band of
   four minimum hashes, for 40 bands.  Two linked texts miss each other in all
   bands with a probability of less than one in three million.
3. In each group the classes are compared with its most central one, and links
   join them to components.
4. Groups that still hold several components are searched as a token-group
   matrix: the union of what the others hold bounds the overlap that a set can
   have with any of them.  Only sets whose bound is high enough are opened and
   compared with each other.  A large group is cut into blocks, and each pair of
   blocks is searched, so no task holds more than two blocks.

No pair of texts with equal sets is ever made, nor are all pairs of a group.

Odd input: a null text, or one without words, has an empty set and is linked
with nothing; rows with the same doc_id count as one document; a null doc_id
gets the component of its class, if that has other members, else null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayroll.llm.components import components
from dayroll.llm.storage import map_batches, stored, table
from dayroll.llm.words import SPACED, mix, sliced, split_words

SHINGLE = 5
BANDS, ROWS = 40, 4
PERCENT = 75
BLOCK_SHINGLES, BLOCK_SETS = 1_000_000, 2_500  # most in a block of a group
BROADCAST_IDS = 2_000_000

_random = np.random.default_rng(20240304)
_PLACES = _random.integers(0, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = split_words(texts, SPACED)
    hashes, n = words.hashes, len(words.hashes)
    shingles = np.zeros(n, np.uint64)
    for place in range(SHINGLE):
        shingles[: n - place] += hashes[place:] * _PLACES[place]
    shingles, sets = mix(shingles), []
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - start >= SHINGLE:
            sets.append(np.unique(shingles[start : end - SHINGLE + 1]))
        elif end > start:
            whole = (hashes[start:end] * _PLACES[: end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
            sets.append(mix(np.array([whole], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def bands(shingles: np.ndarray) -> np.ndarray:
    """A hash for each band of minimum hashes of a set."""
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    small = shingles.astype(np.uint32)
    for start in range(0, len(small), 1024):
        np.minimum(least, (small[start : start + 1024, None] * _FACTORS + _TERMS).min(axis=0), out=least)
    rows = least.reshape(BANDS, ROWS).astype(np.uint64) * _PLACES[:ROWS]
    return mix(rows.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and bands of every text; the last two are null for empty sets."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([bands(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_key", "bands"],
            )

    return map_batches(docs.select("doc_id", "text"), sign, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>")


def _sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and shingles of the documents in ``ids``, which are sent to all tasks if they are few."""
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"]
            )

    chosen = docs.select("doc_id", "text").join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")
    return map_batches(chosen, read, "doc_id bigint, shingles array<bigint>")


def _linked(edges: DataFrame, sets: DataFrame) -> DataFrame:
    """The edges (``a``, ``b``) between similar sets."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("in_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("in_b"))
    both = F.size(F.array_intersect("in_a", "in_b"))
    return edges.join(a, "a").join(b, "b").where(
        100 * both >= PERCENT * (F.size("in_a") + F.size("in_b") - both)
    ).select("a", "b")


def open_group(sets: list[np.ndarray], labels: np.ndarray) -> list[tuple[int, int]]:
    """Links between sets of different labels; enough of them to join all that are linked.

    Sets leave the search once the union of what other labels hold can't
    overlap with them enough.  The others are compared with each other.
    """
    sizes, alive = np.array([len(s) for s in sets]), np.arange(len(sets))
    while True:
        own = np.repeat(np.arange(len(alive)), sizes[alive])
        tokens, columns = np.unique(np.concatenate([sets[i] for i in alive] or [np.zeros(0)]), return_inverse=True)
        least, most = np.full(len(tokens), np.iinfo(np.int64).max), np.full(len(tokens), np.iinfo(np.int64).min)
        np.minimum.at(least, columns, labels[alive][own])
        np.maximum.at(most, columns, labels[alive][own])
        shared = least != most
        bound = np.bincount(own, weights=shared[columns], minlength=len(alive))
        smallest = np.maximum(sizes[alive].min(initial=0), sizes[alive] * PERCENT / 100)
        stays = (100 + PERCENT) * bound >= PERCENT * (sizes[alive] + smallest)
        if stays.all():
            break
        alive = alive[stays]
    if not len(alive):
        return []
    number = np.cumsum(shared) - 1
    own, columns = own[shared[columns]], number[columns[shared[columns]]]
    overlap = np.zeros((len(alive), len(alive)), np.float32)
    order = np.argsort(columns, kind="stable")
    own, columns, width = own[order], columns[order], 2048
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(columns, (start, start + width))
        holds = np.zeros((len(alive), width), np.float32)
        holds[own[a:b], columns[a:b] - start] = 1
        overlap += holds @ holds.T
    # tokens of one label alone don't count above, and are not needed between labels
    union = sizes[alive][:, None] + sizes[alive][None, :] - overlap
    other = labels[alive][:, None] < labels[alive][None, :]
    found, joined = [], {}

    def root(label):
        while joined.get(label, label) != label:
            label = joined[label]
        return label

    for i, j in np.argwhere(other & (100 * overlap >= PERCENT * union)).tolist():
        a, b = root(int(labels[alive[i]])), root(int(labels[alive[j]]))
        if a != b:
            joined[a] = b
            found.append((int(alive[i]), int(alive[j])))
    return found


def _late_links(members: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Links across components inside groups that hold more than one."""
    label = F.coalesce("component", "rep")
    members = members.join(labels.withColumnRenamed("node", "rep"), "rep", "left").select("key", "rep", "n", label.alias("component"))
    groups = members.groupBy("key").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("size"),
        F.sum("n").alias("shingles"), F.bit_xor(F.xxhash64("rep")).alias("mark"), F.bit_xor(F.xxhash64("rep", F.lit(1))).alias("mark2"),
    ).where("least < most")
    groups = groups.groupBy("size", "shingles", "mark", "mark2").agg(F.min("key").alias("key"))  # equal groups once
    blocks = F.ceil(F.greatest(F.col("shingles") / BLOCK_SHINGLES, F.col("size") / BLOCK_SETS)).cast("int")
    block = F.pmod(F.xxhash64("rep", F.lit(2)), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least("block", o).alias("i"), F.greatest("block", o).alias("j")))
    rows = (
        members.join(groups.select("key", blocks.alias("blocks")), "key").withColumn("block", block)
        .select("key", "rep", "component", F.explode(pairs).alias("pair"))
        .join(sets.withColumnRenamed("doc_id", "rep"), "rep")
    )

    def search(group: pa.Table) -> pa.Table:
        lists = group.column("shingles").combine_chunks()
        sets = [np.asarray(x.values).view(np.uint64) for x in lists]
        rep = group.column("rep").to_pylist()
        found = open_group(sets, np.asarray(group.column("component")))
        return pa.table({"a": pa.array([rep[i] for i, _ in found], pa.int64()), "b": pa.array([rep[j] for _, j in found], pa.int64())})

    return rows.groupBy("key", "pair").applyInArrow(search, "a bigint, b bigint")


def similar_components(docs: DataFrame) -> DataFrame:
    """Components of linked texts: doc_id, n_shingles and component_id (the smallest doc_id reached), a row for each row of ``docs``."""
    signed = stored(signatures(docs), "signatures")
    classes = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n_shingles", "bands"))).alias("first")
    )
    banded = classes.where("first.doc_id is not null").select(
        F.col("first.doc_id").alias("rep"), F.col("first.n_shingles").alias("n"), F.explode("first.bands").alias("key")
    )
    shared = banded.groupBy("key").agg(F.min("rep").alias("least"), F.max("rep").alias("most"), F.count("*").alias("size"))
    members = stored(banded.join(shared.where("least < most").select("key", "size"), "key"), "groups")

    central = members.groupBy("rep").agg(F.sum("size").alias("company"))
    centers = members.join(central, "rep").groupBy("key").agg(F.max(F.struct("company", "rep")).getField("rep").alias("b"))
    edges = members.join(centers, "key").where("rep <> b").select(
        F.least("rep", "b").alias("a"), F.greatest("rep", "b").alias("b")
    ).distinct()
    sets = stored(_sets(docs, stored(members.select(F.col("rep").alias("doc_id")).distinct(), "candidates")), "shingles")
    links = stored(_linked(edges, sets), "similar")
    labels = components(links)
    late = stored(_late_links(members, labels, sets), "similar")
    if not late.isEmpty():
        labels = components(links.union(late))

    rep = signed.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("rep"))
    return (
        signed.select("doc_id", "n_shingles", "set_key").join(rep, "set_key", "left")
        .join(labels.withColumnRenamed("node", "rep"), "rep", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "rep", "doc_id").alias("component_id"))
    )


def drop_similar(docs: DataFrame) -> DataFrame:
    """Keep one row of each component, that with the smallest doc_id.

    If ids are null or repeated, the rows are numbered first, and the first row
    of each component stays.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        dropped = similar_components(docs).where("doc_id <> component_id").select("doc_id")
        return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    given = "_".join(["given", *docs.columns])  # longer than any of them
    numbered = stored(docs.withColumns({given: F.col("doc_id"), "doc_id": F.monotonically_increasing_id()}), "numbered")
    return drop_similar(numbered).withColumn("doc_id", F.col(f"`{given}`")).select(docs.columns)


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of similar texts among all documents."""
    return similar_components(table(spark, base_dir, "documents"))
