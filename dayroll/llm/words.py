"""Splitting whole columns of text into words, a batch at a time.

A batch of texts is one byte buffer with offsets.  Working on the buffer
rather than on Python strings finds and hashes all of its words in a few
array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spark SQL form of one blank: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = r"[\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\x0c\r"

_SLICE_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_table(separators: bytes) -> np.ndarray:
    """For each byte: 0 if it separates words, else the byte with A-Z in lower case."""
    out = np.arange(256, dtype=np.uint8)
    out[65:91] += 32
    out[np.frombuffer(separators, np.uint8)] = 0
    return out


#: Words are runs of anything but blanks.  A zero byte is part of a word; it
#: counts as byte 255, which UTF-8 never uses.
SPACED = byte_table(BLANKS.encode())
SPACED[0] = 255
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALNUM = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))


@dataclass
class Words:
    """The words of some texts: ``hashes[k]``, ``starts[k]`` and ``ends[k]`` (byte
    positions in ``data``) of word k; text i has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each take half a megabyte at most, or are a single text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = byte_buffer(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + _SLICE_BYTES, side="right")) - 1
            end = max(end, at + 1)
            yield batch.slice(at, end - at)
            at = end


def replaced(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """The batch with other values in some of its columns."""
    names = batch.schema.names
    arrays = [
        pa.array(columns[n], batch.schema.field(n).type) if n in columns else batch.column(n) for n in names
    ]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: none), and where each text begins, with the end of the last."""
    texts = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    if texts.null_count:
        texts = texts.fill_null(b"")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        size = max(n, _SLICE_BYTES + 1)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if size <= 4 * _SLICE_BYTES:
            _powers[name] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(column: pa.Array, table: np.ndarray) -> Words:
    """Find the words of every text (null: none) and hash them to 64 bits."""
    data, offsets = byte_buffer(column)
    mapped = table[data]
    inside = mapped != 0
    opens, closes = inside.copy(), inside.copy()
    if len(data):
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mapped * _power("up", _BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power("down", _INVERSE, len(data) + 1)[starts]
    hashes = mix(hashes + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def hash_word(word: bytes) -> int:
    """The hash that ``split_words`` gives a word already in lower case."""
    value, power = 0, 1
    for byte in word:
        value = (value + (byte or 255) * power) & (1 << 64) - 1
        power = power * int(_BASE) & (1 << 64) - 1
    return int(mix(np.array([(value + len(word)) & (1 << 64) - 1], np.uint64))[0])


def word_array(text: Column) -> Column:
    """Spark column: the words of ``text`` as an array (null: none)."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK + "+"))


def count_chars(text: Column, chars: str) -> Column:
    """Spark column: how many characters of ``text`` are among ``chars``."""
    return F.char_length(text) - F.char_length(F.translate(text, chars, ""))
