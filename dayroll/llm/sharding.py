"""Uniformly shuffled shards of exact size, by a communication matrix.

Rows are spread over blocks by a hash.  A random matrix says how many rows of
each block go to each run of each shard; its rows add up to the sizes of the
blocks, its columns to the sizes of the runs, and it is drawn from the
multivariate hypergeometric distribution, as a uniform shuffle would give it.
Each block is then permuted and dealt out by its row of the matrix, and each
run permuted again.  Neither a block nor a run is ever more than a small part
of the data, and only the sizes of the blocks come to the driver.

All random choices are hashes of the rows' keys, so a task that runs again
makes the same ones.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayroll.llm.storage import table

BLOCKS = 256
RUNS = 16  # per shard


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken out of ``good + bad`` are good, at any size."""
    if good + bad < 10**9:
        return int(rng.hypergeometric(good, bad, draws))
    # NumPy stops here: invert the distribution around its mode, where all of its weight lies
    total = good + bad
    mean = draws * good / total
    reach = 40 + int(12 * np.sqrt(mean * (bad / total) * ((total - draws) / total)))
    low, high = max(0, draws - bad, int(mean) - reach), min(good, draws, int(mean) + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    weights = np.concatenate(([0.0], np.cumsum(steps)))
    sums = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(sums, rng.random() * sums[-1]))


def communication_matrix(blocks: list[int], runs: list[int], seed: int) -> list[list[int]]:
    """Random counts with the given row sums (``blocks``) and column sums (``runs``)."""
    rng, left, matrix = np.random.default_rng(seed), list(runs), []
    for size in blocks:
        rest, row = sum(left), []
        for run, room in enumerate(left):
            taken = hypergeometric(rng, room, rest - room, size) if size else 0
            rest, size = rest - room, size - taken
            left[run] -= taken
            row.append(taken)
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, keys: list[str], shards: int = 16, seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard) in a uniformly random order.

    Shard sizes differ by one at most.  ``keys`` should tell rows apart; rows
    equal in all of them are interchangeable.  Nulls are keys like any other.
    An empty table gives an empty one.
    """

    def order(step: int) -> list[Column]:
        return [F.xxhash64(*keys, F.lit(seed), F.lit(step)), *map(F.col, keys)]

    rows = rows.withColumn("_block", F.pmod(order(0)[0], F.lit(BLOCKS)).cast("int"))
    sizes = dict(rows.groupBy("_block").count().collect())
    total = sum(sizes.values())
    shard_size = [total // shards + (s < total % shards) for s in range(shards)]
    runs = [size * (r + 1) // RUNS - size * r // RUNS for size in shard_size for r in range(RUNS)]
    matrix = communication_matrix([sizes.get(b, 0) for b in range(BLOCKS)], runs, seed)
    ends = json.dumps([[int(x) for x in np.cumsum(row)] for row in matrix])

    spark = rows.sparkSession
    plan = spark.range(1).select(F.posexplode(F.from_json(F.lit(ends), "array<array<bigint>>")).alias("_block", "_ends"))
    dealt = rows.withColumn("_place", F.row_number().over(Window.partitionBy("_block").orderBy(*order(1))))
    dealt = dealt.join(F.broadcast(plan), "_block")  # BLOCKS rows of RUNS x shards numbers
    shard = F.expr(f"size(filter(sequence(1, {shards}), s -> _ends[s * {RUNS} - 1] < _place))")
    dealt = dealt.withColumn("shard", shard)
    run = F.expr(f"size(filter(sequence(1, {RUNS}), r -> _ends[shard * {RUNS} + r - 1] < _place))")
    dealt = dealt.withColumn("_run", run).drop("_block", "_ends", "_place")
    start = F.expr(f"(({total // shards} + if(shard < {total % shards}, 1, 0)) * _run) div {RUNS}")
    place = F.row_number().over(Window.partitionBy("shard", "_run").orderBy(*order(2)))
    return dealt.withColumn("slot", start + place - 1).drop("_run")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards with equal numbers of rows.

    Only ids, sizes and checksums of the texts are shuffled.  Returns doc_id,
    size (UTF-8 bytes plus 1), text_crc32 (null: 0), law, shard, slot and
    grown_shard (null, as an added shard would take rows anew).
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(docs, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
