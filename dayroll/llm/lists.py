"""Ranking linked lists that are spread over all executors.

A list is a table with a row for each element, which names the next element.
To find what lies before each of them, every round deals the elements into
blocks, and each task follows the links inside its block: a run of linked
elements becomes a single element of a shorter list.  Once that list fits one
block, its places are known, and each round before hands them back to the
elements of its runs.

The first round's blocks are ranges of the element ids, which suits lists that
mostly lead to near ids.  Later rounds toss a coin for each element and put
those with tails next to their successors with heads, so that a quarter of all
links, at least, disappears in each round, whatever the order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayroll.llm.scans import whole_partitions
from dayroll.llm.storage import stored

BLOCK = 100_000


def _positions(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray) -> np.ndarray:
    """Where each pair (``of_a``, ``of_b``) lies among the pairs (``a``, ``b``); -1 if it doesn't."""
    names = np.unique(a)
    width = int(b.max()) + 1
    codes = np.searchsorted(names, a) * width + b
    order = np.argsort(codes)
    name = np.minimum(np.searchsorted(names, of_a), len(names) - 1)
    wanted = name * width + of_b
    place = np.minimum(np.searchsorted(codes, wanted, sorter=order), len(a) - 1)
    found = (names[name] == of_a) & (of_b >= 0) & (of_b < width) & (codes[order[place]] == wanted)
    return np.where(found, order[place], -1)


def rank_list(links: DataFrame, weights: list[str], block: int = BLOCK) -> DataFrame:
    """For each element of linked lists, the sums of the ``weights`` of all elements before it.

    Elements are named by two whole numbers, ``a`` and ``b`` (0 or more);
    ``next_a`` and ``next_b`` name the next one (null in the last).  Returns
    ``a``, ``b`` and the sums under the names of the weights.
    """
    columns = ["a", "b", "head_a", "head_b", *weights, "next_a", "next_b", *(f"run_{w}" for w in weights)]

    def contract(table: pa.Table) -> pa.Table:
        a, b = table.column("a").to_numpy(), table.column("b").to_numpy()
        next_a, next_b = (table.column(c).fill_null(-1).to_numpy() for c in ("next_a", "next_b"))
        following = _positions(a, b, next_a, next_b)
        head = np.arange(len(a))
        linked = following >= 0
        head[following[linked]] = np.flatnonzero(linked)  # at first the element before
        starts = head == np.arange(len(a))
        own = [table.column(w).to_numpy() for w in weights]
        sums = [np.where(starts, 0, w[head]) for w in own]
        while not starts[head].all():
            sums = [s + s[head] for s in sums]
            head = head[head]
        out = dict(a=a, b=b, head_a=a[head], head_b=b[head]) | dict(zip(weights, sums))
        tails = np.flatnonzero(~linked)
        runs = {"next_a": next_a, "next_b": next_b} | {f"run_{w}": s + o for w, s, o in zip(weights, sums, own)}
        for name, values in runs.items():  # told at the head of each run
            told = np.zeros(len(a), np.int64)
            told[head[tails]] = values[tails]
            out[name] = pa.array(told, mask=~starts)
        out["next_a"] = pc.if_else(pc.less(out["next_b"], 0), None, out["next_a"])
        out["next_b"] = pc.if_else(pc.less(out["next_b"], 0), None, out["next_b"])
        return pa.table(out)

    def joined_pairs(step: int) -> list[Column]:
        def heads(a: str, b: str) -> Column:
            return F.pmod(F.xxhash64(a, b, F.lit(step)), F.lit(2)) == 0

        follow = F.coalesce(~heads("a", "b") & heads("next_a", "next_b") & F.col("next_a").isNotNull(), F.lit(False))
        return [F.when(follow, F.col(f"next_{c}")).otherwise(F.col(c)) for c in "ab"]

    rounds, left = [], links.select("a", "b", "next_a", "next_b", *weights)
    while True:
        blocks = -(-left.count() // block) or 1
        if blocks == 1:
            dealt = left.coalesce(1)
        elif rounds:
            dealt = left.repartition(blocks, *joined_pairs(len(rounds)))
        else:
            dealt = left.repartitionByRange(blocks, "a", "b")
        schema = ", ".join(f"{c} bigint" for c in columns)
        rounds.append(stored(dealt.mapInArrow(whole_partitions(contract), schema), "runs"))
        if blocks == 1:
            break
        run = {w: F.col(f"run_{w}") for w in weights}
        left = rounds[-1].where("a = head_a and b = head_b").select("a", "b", "next_a", "next_b", *(c.alias(w) for w, c in run.items()))

    ranked = rounds.pop().select("a", "b", *weights)
    while rounds:
        heads = ranked.select(F.col("a").alias("head_a"), F.col("b").alias("head_b"), *(F.col(w).alias(f"to_{w}") for w in weights))
        runs = rounds.pop().select("a", "b", "head_a", "head_b", *weights)
        ranked = runs.join(heads, ["head_a", "head_b"]).select("a", "b", *((F.col(w) + F.col(f"to_{w}")).alias(w) for w in weights))
    return ranked
