"""The conversation trie, and the scans and list ranking below it, against plain Python."""

import collections
import hashlib
import random
import zlib

import pytest

from dayroll.llm import lists, prefix_trie, scans

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
TURNS = "conv_id bigint, turn bigint, role string, text string, place string"


def plain_trie(rows):
    """Every node, by listing all beginnings of all conversations."""
    turns = collections.defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members = collections.defaultdict(list)
    ends = collections.defaultdict(list)
    for c in sorted(turns):
        head = zlib.crc32(str(c).encode()) % 6
        rebuilt = tuple(turns.get(c - c % 100, [])[:head] + turns[c][head:])
        ends[rebuilt].append(c)
        for d in range(len(rebuilt) + 1):
            members[rebuilt[:d]].append(c)
    children, leaves, saved = collections.Counter(), collections.Counter(), collections.Counter()
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    return {
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n, m in members.items()
    }


def trie(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
    return [tuple(r) for r in prefix_trie.trie_nodes(*prefix_trie.with_family_heads(prefix_trie.numbered_turns(df))).select(*COLUMNS).collect()]


@pytest.fixture(scope="module")
def turns():
    """Made-up turns: shared beginnings, repeated rows and turn numbers, nulls, and one long conversation."""
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "bot"]), rng.choice(["yes", "no", "why?"])) for c in range(95, 420) for t in range(rng.randrange(1, 8))]
    rows += [(500, t, "user", f"turn {t % 3} \U0001f600") for t in range(700)]
    rows += [(501, t, "user", f"turn {t % 3} \U0001f600") for t in range(650)]
    rows += [(700, None, "user", None), (700, None, None, "b"), (700, 1, "bot", "a"), (700, 1, "bot", "a"), (903, 0, None, None)]
    rows += [(10**12 + 1, 0, "user", "far away"), (10**12, 0, "user", "yes")]
    return rows


def test_trie_matches_listing_all_beginnings(spark, turns):
    found = trie(spark, turns)
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(turns)


def test_trie_in_many_small_blocks(spark, turns, monkeypatch):
    """The same nodes when groups and the tour are cut into many parts."""
    monkeypatch.setattr(prefix_trie, "rank_list", lambda links, weights: lists.rank_list(links, weights, block=150))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert set(trie(spark, turns[:900])) == plain_trie(turns[:900])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_trie_of_nothing(spark):
    assert trie(spark, []) == []


def test_scan_of_a_group_over_many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = [(g, i, i * 7 + g) for g, n in ((1, 3), (2, 900), (3, 1), (4, 40)) for i in range(n)]
        df = spark.createDataFrame(rows, "g bigint, i bigint, v bigint").repartition(5)
        found = {(r.g, r.i): r for r in scans.scan_groups(df, ["g"], ["i"], xor=("v",), ahead=("v",)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(found) == len(rows)
    so_far = {}
    for g, i, v in rows:
        so_far[g] = so_far.get(g, 0) ^ v
        row, following = found[g, i], found.get((g, i + 1))
        assert (row.place, row.xor_v, row.ahead_v) == (i + 1, so_far[g], following.v if following else None)


def test_list_in_random_order(spark):
    """A list that jumps about, ranked in blocks far smaller than itself."""
    ids = list(range(3000))
    random.Random(1).shuffle(ids)
    links = [(a, 0, b, None if b is None else 0, a) for a, b in zip(ids, [*ids[1:], None])]
    ranked = lists.rank_list(spark.createDataFrame(links, "a bigint, b bigint, next_a bigint, next_b bigint, w bigint"), ["w"], block=400)
    before, total = {}, 0
    for a in ids:
        before[a], total = total, total + a
    assert {r.a: r.w for r in ranked.collect()} == before
