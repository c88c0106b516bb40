"""Finding and removing test-set passages in training texts.

All test items are merged into one generalised suffix automaton over words.
Each training text then runs through it once, word by word; the automaton
tells at every word how long a passage ending there also stands in some item.
Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
lower case.

An item *window* is ``window`` consecutive words of an item; an item of fewer
words, but not none, is one window.  A word of a text is *hit* if it lies in
any occurrence of a window.

The automaton is sent to all tasks.  Its size is bounded: items are taken in
blocks of at most ``block_words`` words, and the texts are read once for each
block, so a larger test set means more passes, not more memory.

Odd input: a null or empty text has no words and no hits; an item without
words matches nothing; an item with a null id is matched, but not listed;
repeated items count once.  Texts of any length are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayroll.llm.storage import map_batches, table
from dayroll.llm.words import ALNUM, Words, hash_word, replaced, sliced, split_words

WINDOW = 10
BLOCK_WORDS = 2_000_000


class ItemAutomaton:
    """The generalised suffix automaton of some test items, with the windows each state stands for."""

    def __init__(self, items: list[tuple[int | None, list[bytes]]], window: int):
        self.window = window
        vocabulary = sorted({w for _, words in items for w in words})
        hashes = np.array([hash_word(w) for w in vocabulary], np.uint64)
        order = np.argsort(hashes)
        self.vocabulary, self.numbers = hashes[order], order
        number = {w: k for k, w in enumerate(vocabulary)}
        self.moves: list[dict[int, int]] = [{}]
        self.suffix, self.length = [-1], [0]
        self.windows: dict[int, set[int]] = {}  # state of a full window: places of its items in self.ids
        self.short: dict[int, set[int]] = {}  # state of a whole item of fewer words
        self.ids = [i for i, _ in items]
        self.shortest = min((min(len(w), window) for _, w in items if w), default=window)
        ends = []
        for place, (_, words) in enumerate(items):
            state, states = 0, []
            for word in words:
                state = self._add(state, number[word])
                states.append(state)
            ends.append((place, states))
        for place, states in ends:
            self._mark(place, states, [number[w] for w in items[place][1]])
        self.above = self._short_above()

    def _add(self, last: int, word: int) -> int:
        """Append a word to the item that ends in state ``last``."""
        moves, suffix, length = self.moves, self.suffix, self.length
        known = moves[last].get(word)
        if known is not None:
            return known if length[known] == length[last] + 1 else self._split(last, word, known)
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        suffix.append(0)
        state = last
        while state != -1 and word not in moves[state]:
            moves[state][word] = new
            state = suffix[state]
        if state != -1:
            known = moves[state][word]
            suffix[new] = known if length[known] == length[state] + 1 else self._split(state, word, known)
        return new

    def _split(self, state: int, word: int, known: int) -> int:
        """Give the shorter passages of ``known`` a state of their own."""
        new = len(self.moves)
        self.moves.append(dict(self.moves[known]))
        self.length.append(self.length[state] + 1)
        self.suffix.append(self.suffix[known])
        self.suffix[known] = new
        while state != -1 and self.moves[state].get(word) == known:
            self.moves[state][word] = new
            state = self.suffix[state]
        return new

    def _mark(self, place: int, states: list[int], words: list[int]) -> None:
        if not words:
            return
        state = 0
        for at, word in enumerate(words):  # states may have been split since the item was added
            state = self.moves[state][word]
            if at + 1 >= self.window:
                self.windows.setdefault(self.window_state(state), set()).add(place)
        if len(words) < self.window:
            self.short.setdefault(state, set()).add(place)

    def window_state(self, state: int) -> int:
        """The state of the last ``window`` words, given the state of a passage at least as long."""
        while self.length[self.suffix[state]] >= self.window:
            state = self.suffix[state]
        return state

    def _short_above(self) -> list[int]:
        """For each state, the nearest shorter suffix that is a whole short item, or 0."""
        above = [0] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.length.__getitem__):
            parent = self.suffix[state]
            above[state] = parent if parent in self.short else above[parent]
        return above

    def word_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of hashed words in the items' vocabulary; -1 for other words."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, self.numbers[at], -1)

    def run(self, numbers: list[int], start: int, spans: list[list[int]], found: set[int]) -> None:
        """Read consecutive known words; add the hit spans (first word, end) and the items found."""
        moves, suffix, length, window = self.moves, self.suffix, self.length, self.window
        state = matched = 0
        for at, word in enumerate(numbers, start + 1):
            to = moves[state].get(word)
            while to is None and state:
                state = suffix[state]
                matched = length[state]
                to = moves[state].get(word)
            if to is None:
                continue
            state, matched = to, matched + 1
            hit = 0
            if matched >= window:
                hit = window
                found |= self.windows[self.window_state(state)]
            short = state if state in self.short and matched == length[state] else self.above[state]
            while short:
                hit = max(hit, length[short])
                found |= self.short[short]
                short = self.above[short]
            if hit:
                first = at - hit
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append([first, at])

    def match(self, words: Words) -> Iterator[tuple[int, list[list[int]], set[int]]]:
        """For each text with hits: its place, the hit spans in words, and the places of the items.

        A window holds known words only, so runs of known words shorter than
        the shortest window are passed over.
        """
        numbers = self.word_numbers(words.hashes)
        known = numbers >= 0
        breaks = np.zeros(len(known) + 1, bool)
        breaks[words.first] = True
        opens = known & (breaks[:-1] | ~np.concatenate(([False], known[:-1])))
        closes = known & (breaks[1:] | ~np.concatenate((known[1:], [False])))
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        long = ends - starts >= self.shortest
        starts, ends = starts[long], ends[long]
        texts = np.searchsorted(words.first, starts, side="right") - 1
        current, spans, found = -1, [], set()
        for text, start, end in zip(texts.tolist(), starts.tolist(), ends.tolist()):
            if text != current:
                if spans:
                    yield current, spans, found
                current, spans, found = text, [], set()
            self.run(numbers[start:end].tolist(), start, spans, found)
        if spans:
            yield current, spans, found


def item_blocks(items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> Iterator[ItemAutomaton]:
    """Automata of the items (``item_id``, ``text``), each over at most ``block_words`` words.

    An item longer than a block gets one of its own.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.expr(r"regexp_extract_all(_text, '[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+', 0)")
    split = (
        items.select("item_id", lower.alias("_text")).select("item_id", words.alias("_words"))
        .where(F.size("_words") > 0).distinct().orderBy("item_id", "_words")
    )
    block, size = [], 0
    for row in split.toLocalIterator():
        if block and size + len(row[1]) > block_words:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        block.append((row[0], [w.encode() for w in row[1]]))
        size += len(row[1])
    yield ItemAutomaton(block, window)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Say for every text which words test items hit, and which items those are.

    Returns the columns of ``docs`` (which has ``text``) and ``_n_words``,
    ``_spans`` (array of first word and end, in order, not touching) and
    ``_items`` (ids with an occurring window, sorted as strings).  The texts
    are not shuffled.
    """
    docs = docs.withColumns({
        "_n_words": F.lit(0).cast("bigint"),
        "_spans": F.lit(None).cast("array<array<bigint>>"), "_items": F.lit(None).cast("array<string>"),
    })
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema])
    for automaton in item_blocks(items, window, block_words):
        shared = docs.sparkSession.sparkContext.broadcast(automaton)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for batch in sliced(batches):
                words = split_words(batch.column("text"), ALNUM)
                spans = [x or [] for x in batch.column("_spans").to_pylist()]
                ids = [x or [] for x in batch.column("_items").to_pylist()]
                for text, hit, items_hit in automaton.match(words):
                    first = int(words.first[text])
                    spans[text] = _merged(spans[text] + [[a - first, b - first] for a, b in hit])
                    named = {str(automaton.ids[i]) for i in items_hit if automaton.ids[i] is not None}
                    ids[text] = sorted(named.union(ids[text]))
                yield replaced(batch, _n_words=np.diff(words.first), _spans=spans, _items=ids)

        docs = map_batches(docs, scan, schema)
    return docs


def _merged(spans: list[list[int]]) -> list[list[int]]:
    """Join spans that overlap or touch."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def remove_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Cut hit spans out of the texts, and drop texts of which more than ``max_coverage`` of the words are hit.

    Columns stay as they are, but for ``text``, from which each span goes
    with the characters between its words, and ``n_chars``, if there is one,
    which is counted anew for texts that change.
    """
    found, names = find_contamination(docs, items, window, block_words), docs.columns
    hit = F.expr("aggregate(_spans, 0L, (n, s) -> n + s[1] - s[0])")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            spans, changed = batch.column("_spans").to_pylist(), {}
            if any(spans):
                words = split_words(batch.column("text"), ALNUM)
                for text in (i for i, x in enumerate(spans) if x):
                    first, at, pieces = words.first[text], words.offsets[text], []
                    for start, end in spans[text]:
                        pieces.append(words.data[at : words.starts[first + start]].tobytes())
                        at = words.ends[first + end - 1]
                    pieces.append(words.data[at : words.offsets[text + 1]].tobytes())
                    changed[text] = b"".join(pieces).decode()
            columns = {}
            for name, value in (("text", str), ("n_chars", len)):
                if changed and name in names:
                    columns[name] = batch.column(name).to_pylist()
                    for text, new in changed.items():
                        columns[name][text] = value(new)
            yield replaced(batch, **columns).select(names)

    return map_batches(found.where(hit <= max_coverage * F.col("_n_words")), cut, docs.schema)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark items.

    Returns doc_id, n_words, n_hit (words hit), n_items (items with an
    occurring window), items_sha256 (their ids, sorted as strings and joined
    by commas) and contaminated.
    """
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, table(spark, base_dir, "benchmark"))
    hit = F.expr("aggregate(_spans, 0L, (n, s) -> n + s[1] - s[0])")
    return found.select(
        "doc_id", F.col("_n_words").alias("n_words"), hit.alias("n_hit"), F.size("_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
