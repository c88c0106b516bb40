"""The trie of conversation beginnings, and what sharing them would save.

Conversations that begin with the same turns share the path of nodes for these
turns.  Each node is named by its depth and its smallest conversation, as the
nodes of one depth have no conversation in common.

What lies below a node comes from an Euler tour: every node has an arc that
enters it and one that leaves it, and each arc leads to the next one of a walk
around the whole tree.  Ranking that list gives, for every arc, the leaves and
the savings met before it; the difference between a node's two arcs is what
lies below it.  So no step follows the tree's depth, and no node's children
need to fit one task.

Odd input: a null turn comes first; turns of equal number are ordered by role,
then text; a null role or text is an empty one; repeated rows are turns like
any other.  A conversation without turns belongs to the root.  An empty table
has no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayroll.llm.lists import rank_list
from dayroll.llm.scans import scan_groups
from dayroll.llm.storage import stored, table

FAMILY = 100
LONGEST_HEAD = 5


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Each turn as numbers: ``conv_id``, ``place`` (from 1), two hashes of role and text, and the text's length."""
    turns = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    turns = turns.withColumns({
        "content": F.xxhash64("role", "text"), "content2": F.xxhash64(F.lit(1), "text", "role"),
        "chars": F.char_length("text").cast("bigint"),
    })
    return scan_groups(turns, ["conv_id"], ["turn", "role", "text"]).drop("turn")


def with_family_heads(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Begin each conversation with the first turns of its family's first one, in place of as many of its own.

    The families are the hundreds of conversation ids, and the CRC-32 of an id
    says how many turns, up to five, it takes over.  Returns the new turns and
    every conversation with its new length (``turns``).
    """
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (LONGEST_HEAD + 1)
    base = F.col("conv_id") - F.col("conv_id") % FAMILY
    convs = turns.groupBy("conv_id").agg(F.max("place").alias("own")).withColumns({"taken": taken, "base": base})
    heads = turns.where((F.col("conv_id") == base) & (F.col("place") <= LONGEST_HEAD)).withColumnRenamed("conv_id", "base")
    lengths = heads.groupBy("base").agg(F.max("place").alias("head"))
    convs = convs.join(lengths, "base", "left").withColumn("head", F.least("taken", F.coalesce("head", F.lit(0))))
    convs = stored(convs.withColumn("turns", F.col("head") + F.greatest(F.col("own") - F.col("taken"), F.lit(0))), "conversations")

    first = convs.select("conv_id", "base", "head").join(heads, "base").where("place <= head").drop("base", "head")
    rest = turns.join(convs.select("conv_id", "taken", "head"), "conv_id").where("place > taken")
    rest = rest.withColumn("place", F.col("place") - F.col("taken") + F.col("head")).drop("taken", "head")
    return first.unionByName(rest), convs.select("conv_id", "turns")


def _digests(ends: DataFrame, key: list[str]) -> DataFrame:
    """Per ``key``, the SHA-256 of its conversation ids in ascending order, joined by commas.

    A digest has to read its ids in turn; they pass through it and are never held together.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        for batch in batches:
            *keys, ids = (column.to_pylist() for column in batch.columns)
            for name, conv_id in zip(zip(*keys), ids):
                if name == current:
                    state.update(b",%d" % conv_id)
                    continue
                if current is not None:
                    done.append((*current, state.hexdigest()))
                current, state = name, hashlib.sha256(b"%d" % conv_id)
            if len(done) > 10_000:
                yield _rows(done, names)
                done = []
        if current is not None:
            yield _rows([*done, (*current, state.hexdigest())], names)

    names = [*key, "ends_sha256"]
    ordered = ends.select(*key, "conv_id").repartition(*key).sortWithinPartitions(*key, "conv_id")
    return ordered.mapInArrow(digest, ", ".join(f"{c} bigint" for c in key) + ", ends_sha256 string")


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=names)


def trie_nodes(turns: DataFrame, convs: DataFrame) -> DataFrame:
    """All nodes of the trie of ``turns``, with what their subtrees hold.

    Returns conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens and ends_sha256 (see :func:`conversation_trie`).
    """
    key = ["depth", "hash", "hash2"]
    # A place's number goes into its hash, so the exclusive or of a beginning's hashes tells orders apart.
    turns = turns.select(
        "conv_id", F.col("place").alias("depth"), "chars",
        F.xxhash64("content", "place").alias("step"), F.xxhash64("content2", "place").alias("step2"),
    )
    turns = scan_groups(turns, ["conv_id"], ["depth"], xor=("step", "step2"))
    turns = turns.withColumnsRenamed({"xor_step": "hash", "xor_step2": "hash2"})
    nodes = turns.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
        F.max("step").alias("step"), F.max("step2").alias("step2"),
    )
    zero = F.lit(0).cast("bigint")
    root = convs.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(*(zero.alias(c) for c in key), "conv_id", "n_convs", *(zero.alias(c) for c in ("chars", "step", "step2")))
    nodes = stored(nodes.unionByName(root), "trie-nodes")

    ends = turns.join(convs, "conv_id").where("depth = turns").select(*key, "conv_id")
    ends = ends.unionByName(convs.where("turns = 0").select(*(zero.alias(c) for c in key), "conv_id"))
    digests = _digests(ends, key)

    # Each family: the parent (of no parent here), then its children by conversation.
    parents = nodes.select(*key, "conv_id", F.col("conv_id").alias("parent"), zero.alias("child"), "n_convs", "chars")
    children = nodes.where("depth > 0").select(
        (F.col("depth") - 1).alias("depth"), F.col("hash").bitwiseXOR(F.col("step")).alias("hash"),
        F.col("hash2").bitwiseXOR(F.col("step2")).alias("hash2"), "conv_id", zero.alias("parent"), (zero + 1).alias("child"),
        "n_convs", "chars",
    )
    families = scan_groups(parents.unionByName(children), key, ["child", "conv_id"], xor=("parent",), ahead=("conv_id",))
    return _with_subtrees(families, nodes.join(digests, key, "left"))


def _with_subtrees(families: DataFrame, nodes: DataFrame) -> DataFrame:
    child, parent, depth, ahead = F.col("child") == 1, F.col("xor_parent"), F.col("depth"), F.col("ahead_conv_id")
    # Arc 2d enters a node of depth d, arc 2d + 1 leaves it.
    enter = {
        "next_a": F.coalesce(ahead, "conv_id"), "next_b": F.when(ahead.isNull(), 2 * depth + 1).otherwise(2 * depth + 2),
        "leaves": ahead.isNull().cast("bigint"), "saved": (F.col("n_convs") - 1) * F.col("chars"),
    }
    leave = {
        "next_a": F.coalesce(ahead, parent), "next_b": F.when(ahead.isNull(), 2 * depth + 1).otherwise(2 * depth + 2),
        "leaves": F.lit(0), "saved": F.lit(0),
    }
    arcs = families.select(
        F.col("conv_id").alias("a"), F.when(child, 2 * depth + 3).otherwise(2 * depth).alias("b"),
        *(F.when(child, leave[c]).otherwise(enter[c]).cast("bigint").alias(c) for c in enter),
    )
    root_exit = families.where("depth = 0 and child = 0").select(
        F.col("conv_id").alias("a"), (depth + 1).alias("b"), *(F.lit(None).cast("bigint").alias(c) for c in ("next_a", "next_b")),
        *(F.lit(0).cast("bigint").alias(c) for c in ("leaves", "saved")),
    )
    ranked = rank_list(stored(arcs.unionByName(root_exit), "tour"), ["leaves", "saved"])
    sign = 2 * (F.col("b") % 2) - 1
    below = ranked.select(
        F.col("a").alias("conv_id"), F.expr("b div 2").alias("depth"), (sign * F.col("leaves")).alias("n_leaves"),
        (sign * F.col("saved")).alias("saved_tokens"), F.lit(None).cast("bigint").alias("parent_conv_id"), F.lit(0).alias("n_children"),
    )
    # Every child names its parent, and the last one how many there are.
    named = families.where(child).select(
        "conv_id", (depth + 1).alias("depth"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
        parent.alias("parent_conv_id"), F.lit(0).alias("n_children"),
    )
    counted = families.where(child & ahead.isNull()).select(
        parent.alias("conv_id"), "depth", F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
        F.lit(None).cast("bigint").alias("parent_conv_id"), (F.col("place") - 1).alias("n_children"),
    )
    found = below.unionByName(named).unionByName(counted).groupBy("conv_id", "depth").agg(
        F.max("parent_conv_id").alias("parent_conv_id"), F.max("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
    )
    return nodes.select("conv_id", "depth", "n_convs", "ends_sha256").join(found, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )


def conversation_trie(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trie of all conversations, each begun with its family's first turns.

    Returns a row for each node: conv_id (its smallest conversation), depth,
    parent_conv_id, n_convs (conversations that begin so), n_children,
    n_leaves (nodes without children in its subtree), saved_tokens (characters
    that its subtree saves by holding each text once) and ends_sha256 (digest
    of the conversations that end there).
    """
    turns, convs = with_family_heads(numbered_turns(table(spark, base_dir, "conversations")))
    return trie_nodes(turns, convs)
