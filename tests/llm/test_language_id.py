"""Language filters on made-up languages, and n-gram counts against plain Python."""

import collections
import random

import pytest

from dayroll.llm import language_id

SYLLABLES = {"aa": "ka to mi ré su", "bb": "ber gen stü lich ung", "cc": "ka ou ti eau né"}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(2, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def samples():
    """Made-up texts of three languages: some mislabelled, some without a label, and odd ones."""
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang, rng.randrange(3, 80)), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), [6, 3, 1], k=900))]
    wrong = [(i + 900, sentence(rng, "aa", 20), "bb") for i in range(10)]
    odd = [None, "", " \n", "12 34 !?", "\U0001f600 ٣", "Ж", "x"]
    return rows, wrong, [(i + 2000, t, None) for i, t in enumerate(odd)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 0.5) for r in rows], "doc_id bigint, text string, lang string, lang_pred string, score double")


def test_counts_match_plain_counting(spark, samples):
    rows = samples[0][:60] + [(1, "Ab1..Z  é", "aa"), (1, "Ab1..Z  é", "aa"), (2, "long " * 300_000, "dd"), (3, "no label", None)]
    expected = collections.Counter()
    for _, text, lang in rows:
        if lang:
            data = "".join(c.lower() if c > "\x7f" or c.isalpha() else " " for c in text).encode()
            while b"  " in data:
                data = data.replace(b"  ", b" ")
            data = b"\1\1" + data + b"\1"
            expected.update((lang, int.from_bytes(data[i : i + 4], "big")) for i in range(len(data) - 3))
    found = {(r.lang, r.gram): r.n for r in language_id.count_grams(frame(spark, rows)).collect()}
    assert found == expected


@pytest.mark.parametrize("grams, memory", [(language_id.GRAMS, language_id.PASS_BYTES), (60, 2 << 20)])
def test_languages_of_unseen_texts(spark, samples, monkeypatch, grams, memory):
    """In one segment and pass, and in several of both."""
    monkeypatch.setattr(language_id, "GRAMS", grams)
    monkeypatch.setattr(language_id, "PASS_BYTES", memory)
    rows, wrong, odd = samples
    known = language_id.learn_languages(frame(spark, rows[:600] + wrong + odd))
    assert sorted(known.languages) == ["aa", "bb", "cc"] and (len(known.files) > 2) == (grams == 60)
    unseen = frame(spark, rows[600:] + odd + odd)
    named = language_id.name_languages(unseen, known, "doc_id", "lang").collect()
    assert len(named) == len(rows[600:]) + 2 * len(odd)
    right = [r.lang == r.lang_pred for r in named if r.lang]
    assert sum(right) >= 0.98 * len(right)
    assert all(0 <= r.score <= 1 for r in named)
    assert [r.lang_pred for r in sorted(named) if not r.lang][::2] == ["und"] * 5 + [known.languages[0]] * 2


def test_nothing_to_learn_from_and_nothing_to_name(spark, samples):
    nothing = language_id.learn_languages(frame(spark, samples[2]))
    assert {r.lang_pred for r in language_id.name_languages(frame(spark, samples[0][:5]), nothing, "doc_id").collect()} == {"und"}
    known = language_id.learn_languages(frame(spark, samples[0][:50]))
    assert language_id.name_languages(frame(spark, []), known, "doc_id").collect() == []
