"""Hard negatives against scoring every pair."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dayroll.llm import hard_negatives


def plain_negatives(rows, step):
    """Score each anchor with all rows."""
    rows = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    out = set()
    for a, anchor, label in whole:
        if a % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other) for i, v, other in whole if i != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            out |= {(a, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return out


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors in clusters, many of them equal, with odd rows."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.4) for c in centres[i % 4]], rng.choice([i % 4, 0])) for i in range(900)]
    rows += [(i, centres[1], i % 2) for i in range(900, 1100)]
    rows += [(2000, None, 1), (2010, [1.0, None], 1), (2020, [float("nan")], 1), (2030, [float("inf")], 2), (2040, [1.0], None)]
    return rows + [(2050, [2.0, 1.0], 1), (2060, [], 2), (None, [1.0], 1), (2070, [0.0] * 6, 3)]


def mined(spark, rows, step):
    df = spark.createDataFrame([(i, v, label, "x") for i, v, label in rows], "vec_id bigint, embedding array<float>, label int, score string")
    return [tuple(r) for r in hard_negatives.mine_hard_negatives(hard_negatives.usable(df), F.col("vec_id") % step == 0).collect()]


def test_negatives_match_scoring_all_pairs(spark, vectors):
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in vectors]
    found = mined(spark, rows, 10)
    assert len(found) == len(set(found)) > 500
    assert set(found) == plain_negatives([r if r[1] != [] else (r[0], [0.0], r[2]) for r in rows], 10)


def test_no_rows_and_no_anchors(spark, vectors):
    assert mined(spark, [], 10) == []
    assert mined(spark, [(1, [1.0], 1), (2, [1.0], 2)], 10) == []


def test_spanning_tree_of_anchors():
    rng = np.random.default_rng(0)
    points = np.round(100 * rng.normal(size=(40, 8)))
    order, parent, length = hard_negatives.spanning_tree(points)
    assert sorted(order) == list(range(40)) and all(parent[i] < i for i in range(1, 40))
    assert np.allclose(length[1:], np.linalg.norm(points[order[1:]] - points[order[parent[1:]]], axis=1))


def test_large_components_are_exact(spark):
    rows = [(0, [3e6, 1.0], 1), (1, [3e6, 2.0], 1), (2, [2e6, 1.0], 2), (3, [2e6, 1.5], 2)]
    assert set(mined(spark, rows, 50)) == plain_negatives(rows, 50)
