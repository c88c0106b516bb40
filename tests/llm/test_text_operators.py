"""Operators on documents, against plain statements of their rules on made-up texts."""

import collections
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dayroll.llm import decontamination, mixing, quality_rules, quality_scorer, sharding, similar_texts, token_records
from dayroll.llm.storage import stored

BLANK_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_shards_are_whole_even_and_repeatable(docs):
    def shards():
        return sorted(map(tuple, sharding.shuffle_into_shards(docs, ["doc_id", "text"], 4).select("doc_id", "shard", "slot").collect()))

    rows = shards()
    assert sorted(r[0] for r in rows) == sorted(r.doc_id for r in docs.collect())
    slots = collections.defaultdict(list)
    for _, shard, slot in rows:
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert rows == shards()


def test_communication_matrix_keeps_both_margins_at_any_size():
    for blocks, runs in (([5, 0, 7], [4, 4, 4]), ([6 * 10**9, 2 * 10**9], [4 * 10**9, 4 * 10**9])):
        matrix = np.array(sharding.communication_matrix(blocks, runs, 1))
        assert matrix.sum(1).tolist() == blocks and matrix.sum(0).tolist() == runs and (matrix >= 0).all()
    assert abs(matrix[0, 0] - 3 * 10**9) < 10**6


def test_quality_counts_match_their_definition(docs, texts):
    rows = {r.doc_id: r for r in quality_rules.measure(docs).collect()}
    for i, text in enumerate(texts):
        text, row = text or "", rows[i]
        words = BLANK_WORDS.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {p + d for p, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for d in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_quality_limits_follow_each_group(spark):
    rows = [(i, "en", "forum" if i % 2 else "news", " ".join(f"w{i:03}n{k:02}" + ("#" if i % 2 else "") for k in range(60))) for i in range(600)]
    rows += [(1000, "en", "news", " ".join(f"x{k}###" for k in range(60))), (1001, None, None, None)]
    measured = quality_rules.measure(spark.createDataFrame(rows, "doc_id bigint, lang string, source string, text string"))
    kept = {r.doc_id: r.kept for r in quality_rules.judge(measured, quality_rules.thresholds(measured)).collect()}
    assert len(kept) == 602 and all(kept[i] for i in range(600))
    assert not kept[1000] and not kept[1001]


def test_quality_limits_of_small_groups(spark):
    """Small sources have limits of their own, too, but a few texts alone do not make theirs."""
    sizes = {"news": 500, "forum": 100, "board": 40, "odd": 2}
    rows = [
        (f"{source}{i}", "en", source, " ".join(f"w{i:03}n{k:02}" + ("" if source == "news" else "#") for k in range(60)))
        for source, size in sizes.items() for i in range(size)
    ]
    rows.append(("junk", "en", "forum", " ".join(f"x{k}###" for k in range(60))))
    measured = stored(quality_rules.measure(spark.createDataFrame(rows, "doc_id string, lang string, source string, text string")), "measures")
    judged = quality_rules.judge(measured, quality_rules.thresholds(measured)).where("kept")
    assert collections.Counter(r.source for r in judged.collect()) == {"news": 500, "forum": 100, "board": 40}


@pytest.mark.parametrize("window, block_words", [(10, 10**6), (4, 10**6), (4, 50)])
def test_contamination_matches_a_search_for_every_window(spark, window, block_words):
    rng, vocabulary = np.random.default_rng(5), ["a", "B", "c", "\u00e9", "9"]
    make = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [(None, make(6)), (1, ""), (2, None)] + [(i, make(int(rng.integers(1, 14)) + 3)) for i in range(3, 16)]
    texts = [(0, None), (1, "")] + [(i, make(int(rng.integers(0, 60)))) for i in range(2, 120)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = collections.defaultdict(set)
    for item, text in items:
        words = split(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            windows[tuple(words[at : at + window])].add(item)
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    items = spark.createDataFrame(items + items[:5], "item_id bigint, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(docs, items, window, block_words).collect()}
    cleaned = {r.doc_id: r.text for r in decontamination.remove_contamination(docs, items, window, 0.5, block_words).collect()}
    for doc_id, text in texts:
        words, hit, ids = split(text), set(), set()
        for size in range(1, window + 1):
            for at in range(len(words) - size + 1):
                if known := windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    ids |= {str(i) for i in known if i is not None}
        row = found[doc_id]
        assert {p for a, b in row._spans for p in range(a, b)} == hit and row._items == sorted(ids)
        assert (doc_id in cleaned) == (2 * len(hit) <= len(words))
        if doc_id in cleaned:
            assert split(cleaned[doc_id]) == [w for p, w in enumerate(words) if p not in hit]


def _components(texts):
    sets = {}
    for i, text in texts.items():
        words = BLANK_WORDS.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_components_match_all_pairs(spark, docs, texts):
    rows = similar_texts.similar_components(docs).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _components(dict(enumerate(texts)))
    assert similar_texts.similar_components(docs.limit(0)).count() == 0


def test_a_copy_without_an_id_hides_no_near_copies(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(None, text), (1, text), (2, text + " end")], "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in similar_texts.similar_components(docs).collect()} == {None: 1, 1: 1, 2: 1}


def test_components_of_a_family_of_near_copies(spark):
    rng = np.random.default_rng(2)
    base = [f"w{k}" for k in range(150)]
    texts = {}
    for i in range(150):
        words = list(base)
        for at in rng.integers(0, 150, int(rng.integers(0, 9))):
            words[at] = f"edit{i}"
        texts[i] = " ".join(words)
    rows = similar_texts.similar_components(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _components(texts)


def test_opened_groups_join_all_that_are_linked():
    sets = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 5, 10, 60, 400)]
    links = similar_texts.open_group(sets, np.arange(5))
    assert len(links) == 2 and {i for pair in links for i in pair} == {0, 1, 2}


def test_token_records_hold_what_the_tokenizer_gives(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(file), 0
    extra = spark.createDataFrame([(10**6, "a  b \n c"), (10**6 + 1, " lead"), (10**6 + 2, "x\u00a0 y "), (10**6 + 3, "a <|endoftext|> b<|endoftext|>")], "doc_id bigint, text string")
    docs = docs.select("doc_id", "text").union(extra)
    token_records.write_token_records(docs, str(tmp_path / "out"), file)
    rows = token_records.read_token_records(spark, str(tmp_path / "out")).orderBy("start").collect()
    for row, doc in zip(rows, docs.orderBy("doc_id").collect(), strict=True):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, bytes(row.ids)) == (doc.doc_id, start, np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_records_are_read_in_parallel_and_in_any_order(spark, tmp_path):
    file, folder = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path / "out")
    docs = spark.range(400).selectExpr("id as doc_id", "concat('made-up text number ', id) as text")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the few rows fill several files
    try:
        token_records.write_token_records(docs, folder, file)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    index = spark.read.parquet(f"{folder}/index")
    records = token_records.read_token_records(spark, folder)
    tasks = records.select("doc_id", F.spark_partition_id().alias("task")).collect()
    assert index.select("file").distinct().count() > 4 and len({r.task for r in tasks}) > 2
    whole = {r.doc_id: r.ids for r in records.collect()}
    shuffled = token_records.read_chosen_records(index.where("doc_id % 3 = 0").orderBy(F.hash("doc_id")), folder).collect()
    assert len(shuffled) == 134 and all(whole[r.doc_id] == r.ids for r in shuffled)
    assert [r.doc_id for r in shuffled] != sorted(r.doc_id for r in shuffled)


def test_damaged_token_records_are_noticed():
    import io

    data = bytearray(token_records.frame(b"some ids"))
    assert list(token_records.frames(io.BytesIO(data), "f")) == [b"some ids"]
    data[14] ^= 1
    with pytest.raises(ValueError):
        list(token_records.frames(io.BytesIO(data), "f"))
    assert token_records.masked_crc(b"") == (zlib.crc32(b"") + 0xA282EAD8) & 0xFFFFFFFF


def test_mix_comes_to_its_targets(spark):
    sizes = [10, 2000, 3000]  # words; the first source is too small for its share
    rows = [(s * 10**4 + i, "abc"[s] if s < 3 else None, int(x)) for s, n in enumerate((3, 200, 300, 50)) for i, x in enumerate(np.random.default_rng(s).integers(0, 40, n))]
    sizes = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    targets = {r.source: r for r in mixing.source_targets(sizes).collect()}
    total = sum(r.source_size for r in targets.values())
    assert sum(r.target for r in targets.values()) == pytest.approx(total)
    assert targets["a"].target == 3 * targets["a"].source_size
    assert targets["c"].target == pytest.approx(1.5 * targets["b"].target)
    mixed = mixing.mix_sources(sizes, mixing.source_targets(sizes)).collect()
    assert len(mixed) == len(rows) and all(0 <= r.copies <= 3 for r in mixed)
    for source, row in targets.items():
        assert abs(sum(r.copies * r.size for r in mixed if r.source == source) - row.target) <= 20


def test_languages_keep_their_words_while_sources_change(spark):
    rng = np.random.default_rng(6)
    rows = [(i, "ab"[i % 2], ("en", "de")[(i % 2) ^ int(rng.random() < 0.2)], int(rng.integers(20, 200))) for i in range(6000)]
    rows += [(6000, None, None, 50), (6001, "a", None, 0)]
    sizes = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, size bigint")
    targets = mixing.source_targets(sizes)
    rates = {(r.source, r.lang): r.rate for r in mixing.document_rates(sizes, targets).collect()}
    tilts = [rates[source, "en"] / rates[source, "de"] for source in "ab"]
    assert tilts[0] == pytest.approx(tilts[1]) and abs(tilts[0] - 1) > 0.05
    mixed, plain = (mixing.mix_sources(s, targets).collect() for s in (sizes, sizes.drop("lang")))
    assert sorted(mixed) == sorted(mixing.mix_sources(sizes.repartition(5), targets).collect())
    lang = {r[0]: r[2] for r in rows}

    def gap(mix):
        return abs(sum((r.copies - 1) * r.size for r in mix if lang[r.doc_id] == "en"))

    assert gap(mixed) < 0.5 * gap(plain)
    for r in targets.collect():
        assert abs(sum(m.copies * m.size for m in mixed if m.source == r.source) - r.target) <= 200


def test_mixed_documents_keep_their_columns(docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_scorer_learns_from_votes_alone(spark):
    from tests.llm.conftest import PROSE

    rng = np.random.default_rng(4)
    rows = []
    for i in range(900):
        words = list(rng.choice(PROSE, 60))
        if i % 9 == 0:
            words = [w + "***" for w in words]
        elif i % 9 == 1:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words) + "."))
    train, test = (spark.createDataFrame([r for r in rows if (r[0] % 10 == 5) == held], "doc_id bigint, text string") for held in (False, True))
    test = test.union(spark.createDataFrame([(-1, None), (-2, "")], test.schema))
    scores = {r.doc_id: r.score for r in quality_scorer.score_texts(test, *quality_scorer.train(train)).collect()}
    assert scores.pop(-1) is None and scores.pop(-2) is None
    assert np.mean([(s >= 0) == (i % 9 > 1) for i, s in scores.items()]) >= 0.97


def test_scorer_on_odd_documents(docs):
    assert quality_scorer.keep_good(docs).columns == docs.columns
    assert quality_scorer.keep_good(docs.limit(0)).count() == 0


def test_scorer_leaves_other_columns_alone(spark):
    from tests.llm.conftest import PROSE

    rng = np.random.default_rng(5)
    rows = [(i // 2, " ".join(rng.choice(PROSE, 60)) + ("." if i % 9 else " ***" * 60), i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    assert {r.score for r in quality_scorer.keep_good(docs).collect()} == {i for i in range(300) if i % 9}


def test_no_opinion_on_word_lengths_without_spaces(spark):
    texts = ["\u6c34\u8c46\u8150\u6599\u7406" * 30 + "\u3002", "x" * 150]
    votes = quality_scorer.vote(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    at = list(quality_scorer.HEURISTICS).index("characters per word")
    assert [r.votes[at] for r in sorted(votes)] == ["0", "-"]


def test_one_row_of_each_group_stays_whatever_its_ids(spark):
    same, other = "one text that five rows hold in full", "another text that shares an id with it"
    rows = [(1, same, "a"), (1, same, "a"), (2, same, "b"), (None, same, None), (None, same, "c"), (2, other, "d"), (None, None, "e"), (3, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, given string")
    kept = similar_texts.drop_similar(docs)
    assert kept.schema == docs.schema
    assert sorted(str(r.text) for r in kept.collect()) == sorted([same, other, "None", ""])
