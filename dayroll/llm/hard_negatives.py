"""Hard negatives: rows of other labels that score almost as well as an anchor's positives.

Anchors are compared with all rows, a block of anchors with a batch of rows at
a time.  Each block stores a minimum spanning tree of its anchors.  If two
anchors lie a distance apart, their scores for a row differ by that distance
times the row's norm at most.  So a row's score at an anchor bounds its score
at the anchors next to it in the tree, and only rows whose bounds reach into
the window of wanted scores are scored again.

The anchors, a small part of all rows, are searched first.  What they hold
raises the lower end of each window, so tasks report few rows even where every
one of them has its own best.

Odd input: rows with a null id, label, vector or component, or with one that
isn't finite, take no part.  Components that a shorter vector lacks are 0.
Scores are exact as long as they fit 63 bits.
Repeated rows are rows of their own, but no row is compared with one of its own
id; of several anchors with one id, that of the smallest label and vector
counts.  An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayroll.llm.files import create, open_file
from dayroll.llm.storage import stored, table
from dayroll.session import run_root

BLOCK = 512  # anchors
BATCH = 8192  # rows
HELD_BYTES = 64 << 20  # vectors that a task holds at a time
FAR = 1 << 62


def usable(rows: DataFrame) -> DataFrame:
    """The rows that take part: ``vec_id``, ``label`` and ``vector``, whose components are whole numbers of 1/256."""
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), whole.alias("vector")
    )


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column as rows of a matrix."""
    lengths, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    width = int(lengths.max(initial=0))
    if len(values) == width * len(lengths):
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree, by Prim's algorithm.

    Returns the points in an order that puts each after its parent, the place
    of each one's parent in that order, and the distance to it.
    """
    n = len(points)
    order, parent, length = np.zeros(n, int), np.zeros(n, int), np.zeros(n)
    distance, near, left, at = np.full(n, np.inf), np.zeros(n, int), np.ones(n, bool), 0
    for i in range(n):
        order[i], parent[i], length[i], left[at] = at, near[at], distance[at], False
        reach = np.linalg.norm(points - points[at], axis=1)
        closer = left & (reach < distance)
        distance[closer], near[closer] = reach[closer], i
        at = int(np.where(left, distance, np.inf).argmin())
    return order, parent, length


def _store_blocks(anchors: DataFrame) -> tuple[str, list[str]]:
    """Write anchors and their windows to a file for each block, in the order of the block's tree."""
    folder = run_root(anchors.sparkSession, "anchor-blocks")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        rows = pa.Table.from_batches(rows) if rows else ()
        for start in range(0, len(rows), BLOCK):
            block = rows.slice(start, BLOCK).combine_chunks()
            order, parent, length = spanning_tree(matrix(block.column("vector").combine_chunks()))
            block = block.take(pa.array(order)).append_column("parent", pa.array(parent)).append_column("length", pa.array(length))
            name, file = create(folder, "block", ".arrow")
            with file, pa.ipc.new_stream(file, block.schema) as writer:
                writer.write_table(block)
            yield pa.RecordBatch.from_pydict({"file": [name]})

    # Anchors of one label are near each other, and only their rows can be their positives.
    dealt = anchors.repartitionByRange("label", "vec_id").sortWithinPartitions("label", "vec_id")
    return folder, [row.file for row in stored(dealt.mapInArrow(write, "file string"), "anchor-files").collect()]


class _Best:
    """The ``k`` best rows so far of each window: those of the highest scores, then of the smallest ids."""

    def __init__(self, windows: list[dict], k: int):
        self.windows, self.k = windows, k
        self.scores, self.ids = ([np.zeros(0, np.int64) for _ in windows] for _ in range(2))

    def floor(self, w: int) -> int:
        full = len(self.scores[w]) == self.k
        return max(self.windows[w]["low"], int(self.scores[w][-1])) if full else self.windows[w]["low"]

    def add(self, w: int, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.floor(w)) & (scores <= self.windows[w]["high"])
        scores, ids = np.append(self.scores[w], scores[fits]), np.append(self.ids[w], ids[fits])
        first = np.lexsort((ids, -scores))[: self.k]
        self.scores[w], self.ids[w] = scores[first], ids[first]


def _search_block(block: pa.Table, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, same_label: bool, k: int) -> list[tuple]:
    """The best of these rows for all windows of a block: anchor, window, row and score."""
    anchors = matrix(block.column("vector").combine_chunks())
    width = max(anchors.shape[1], vectors.shape[1])
    anchors, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (anchors, vectors))
    sizes, norms = np.linalg.norm(anchors, axis=1), np.linalg.norm(vectors, axis=1)
    largest = sizes.max(initial=0) * norms.max(initial=0)  # no sum on the way to a score is beyond it
    exact = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    anchors, vectors = anchors.astype(exact), vectors.astype(exact)
    columns = (block.column(c).to_pylist() for c in ("vec_id", "label", "windows", "parent", "length"))
    plan = [(*row[:2], _Best(row[2], k), *row[3:]) for row in zip(*columns)]
    for start in range(0, len(ids), BATCH):
        batch = slice(start, start + BATCH)
        rows, norm, row_ids, row_labels = vectors[batch], norms[batch], ids[batch], labels[batch]
        low, high = np.full((2, len(plan), len(rows)), np.inf)
        low[0] = -np.inf
        for i, (anchor, label, best, parent, length) in enumerate(plan):
            if i:
                reach = norm * (length + 1e-9 * (length + sizes[i]))  # with room for rounding
                low[i], high[i] = low[parent] - reach, high[parent] + reach
            wanted = np.zeros(len(rows), bool)
            for w, window in enumerate(best.windows):
                wanted |= (high[i] >= best.floor(w)) & (low[i] <= window["high"])
            wanted = np.flatnonzero(wanted & ((row_labels == label) == same_label) & (row_ids != anchor))
            scores = (rows[wanted] @ anchors[i]).astype(np.int64)
            low[i, wanted] = high[i, wanted] = scores
            for w in range(len(best.windows)):
                best.add(w, scores, row_ids[wanted])
    return [
        (anchor, window["window"], int(row), int(score))
        for anchor, _, best, _, _ in plan for w, window in enumerate(best.windows) for row, score in zip(best.ids[w], best.scores[w])
    ]


def search(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows in each window of each anchor: anchor_id, window, rank, row_id, score.

    ``anchors`` has vec_id, label, vector and ``windows``, an array of numbered
    ranges of scores (window, low, high).
    """
    folder, files = _store_blocks(anchors)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def told() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            vectors = matrix(table.column("vector").combine_chunks())
            ids, labels = (table.column(c).to_numpy() for c in ("vec_id", "label"))
            for name in files:
                with open_file(folder, name) as file:
                    block = pa.ipc.open_stream(file).read_all()
                if found := _search_block(block, vectors, ids, labels, same_label, k):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["anchor_id", "window", "row_id", "score"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes
            if size > HELD_BYTES:
                yield from told()
                held, size = [], 0
        if held:
            yield from told()

    found = rows.mapInArrow(compare, "anchor_id bigint, window bigint, row_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id"))
    return stored(found.withColumn("rank", rank).where(F.col("rank") <= k), "best-rows")


def search_all(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """:func:`search`, first among the anchors themselves, then among all rows for what is at least as good."""
    floors = search(anchors.select("vec_id", "label", "vector"), anchors, same_label, k).where(F.col("rank") == k)
    windows = anchors.select(F.col("vec_id").alias("anchor_id"), F.inline("windows")).join(
        floors.select("anchor_id", "window", "score"), ["anchor_id", "window"], "left"
    ).withColumn("low", F.greatest("low", "score"))
    windows = windows.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("window", "low", "high")).alias("windows"))
    return search(rows, anchors.drop("windows").join(windows, "vec_id"), same_label, k)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)
) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels with the highest scores in a window below the positive's.

    ``rows`` is as :func:`usable` gives it; ``is_anchor`` chooses anchors by
    ``vec_id``.  An anchor's positives are the rows of its label with the
    highest scores.  ``window`` is in per cent of the positive's score.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    everything = F.array(F.struct(*(F.lit(v).cast("bigint").alias(c) for c, v in (("window", 0), ("low", -FAR), ("high", FAR)))))
    near = search_all(rows, anchors.withColumn("windows", everything), True, positives).select(
        "anchor_id", F.col("rank").cast("bigint").alias("window"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    least, most = (F.col("positive_score").cast("decimal(20,0)") * share / 100 for share in window)
    wanted = F.struct("window", F.ceil(least).cast("bigint").alias("low"), F.floor(most).cast("bigint").alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(wanted).alias("windows"))
    found = search_all(rows, anchors.join(windows, "vec_id"), False, negatives)
    return found.join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth row of the embeddings.

    Every seventh row first moves to the next of the ten labels, as wrong
    labels would be found in such data.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, base_dir, "embeddings").withColumn("label", label)
    return mine_hard_negatives(usable(rows), F.col("vec_id") % 50 == 0)
