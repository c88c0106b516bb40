"""Token ids of documents as length-delimited binary records, with an offset index.

A record file is a sequence of frames::

    length of data     unsigned 64-bit
    masked CRC-32 of the eight length bytes    unsigned 32-bit
    data               width, has_id (a byte each), doc_id (signed 64-bit), token ids
    masked CRC-32 of data                      unsigned 32-bit

All numbers are little-endian.  Token ids take ``width`` bytes each: two if
the vocabulary allows it, else four.  A masked checksum is the CRC-32 turned
right by 15 bits plus 0xA282EAD8, so that checksums of data which hold
checksums stay sound.  The files of a table hold the documents in ascending
order of ``doc_id``: all of part 0, then all of part 1, and so on.  The index
(Parquet, in the folder ``index``) has the file, offset and length of every
record, for reads in any other order.

Odd input: a null or empty text is a record with the end id alone; a null
``doc_id`` comes first and stays null; repeated rows give repeated records.
"""

from __future__ import annotations

import contextlib
import functools
import io
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayroll.llm.files import create, open_at, open_file
from dayroll.llm.storage import map_batches, table
from dayroll.llm.words import sliced
from dayroll.session import run_root

_HEAD = "<BBq"
_CACHED_PIECES = 600_000
_OPEN_FILES = 50


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))))


def frames(file, name: str) -> Iterator[bytes]:
    """The data of each frame, after checking both checksums."""
    while head := file.read(12):
        length, crc = head[:8], head[8:]
        if len(head) < 12 or struct.unpack("<I", crc)[0] != masked_crc(length):
            raise ValueError(f"{name}: damaged length of a record")
        data, crc = file.read(struct.unpack("<Q", length)[0]), file.read(4)
        if len(crc) < 4 or struct.unpack("<I", crc)[0] != masked_crc(data):
            raise ValueError(f"{name}: damaged record")
        yield data


class _UnsafeCut(Exception):
    pass


class PieceEncoder(dict):
    """Encodes texts with a byte-level BPE tokenizer and remembers the pieces between spaces.

    Such a tokenizer joins a single space to the word after it and never
    merges across that border, so pieces can be encoded one by one.  A text
    with white space next to a space has no such border there and is encoded
    whole, and so is one that names a special token.  With ``plain_names`` such
    names are ordinary text, not the token.
    """

    def __init__(self, tokenizer_file: str, plain_names: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # looking for their names takes time, and few texts hold one
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.names = () if plain_names else tuple(token.content for token in added)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.marks = {mark: self.ids(mark) for mark in ".,"}

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, f"<u{self.width}").tobytes()

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _UnsafeCut
        if piece[-1] in ".," and piece[:-1].isalpha():  # letters and marks are never merged either
            ids = self[piece[:-1]] + self.marks[piece[-1]]
        else:
            ids = self.ids(" " + piece)
        if len(piece) <= 40:
            if len(self) >= _CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(name in text for name in self.names):
            self.tokenizer.encode_special_tokens = False
            ids = self.ids(text)
            self.tokenizer.encode_special_tokens = True
            return ids
        first, *rest = text.split(" ")
        if not rest or first[-1:].isspace():
            return self.ids(text)
        try:
            return self.ids(first) + b"".join(map(self.__getitem__, rest))
        except _UnsafeCut:
            return self.ids(text)


@functools.cache
def piece_encoder(tokenizer_file: str, plain_names: bool) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that later ones find most pieces known."""
    return PieceEncoder(tokenizer_file, plain_names)


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, plain_names: bool = False) -> None:
    """Encode ``text`` of every row, append ``end_id`` and write the record files and their index to ``folder``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encoder, name, file, at = TaskContext.get().partitionId(), piece_encoder(tokenizer_file, plain_names), None, None, 0
        end = np.array([end_id], f"<u{encoder.width}").tobytes()
        for batch in sliced(batches):
            if file is None:
                name, file = create(folder, f"part-{part:05d}", ".records")
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text or "") + end
                record = frame(struct.pack(_HEAD, encoder.width, doc_id is not None, doc_id or 0) + ids)
                file.write(record)
                rows.append((doc_id, part, name, at, len(record), len(ids) // encoder.width))
                at += len(record)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "part", "file", "offset", "length", "n_tokens"],
            )
        if file is not None:
            file.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = map_batches(ordered, write, "doc_id bigint, part int, file string, offset bigint, length bigint, n_tokens bigint")
    index.write.parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all record files of ``folder`` back, checking every record.

    Returns ``doc_id``, ``start`` (token ids of all documents before it) and
    ``ids`` (binary: the token ids as little-endian unsigned 32-bit integers).
    """
    index = spark.read.parquet(f"{folder}/index")
    parts = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    parts = parts.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(folder, row["file"]) as file:
                    start, rows, size = row["start"], [], 0
                    for data in frames(file, row["file"]):
                        doc_id, ids = _parsed(data)
                        rows.append((doc_id, start, ids))
                        start, size = start + len(ids) // 4, size + len(ids)
                        if size > 4 << 20:
                            yield _records(rows)
                            rows, size = [], 0
                    yield _records(rows)

    # With a number given, Spark keeps the files apart: each is read by a task of its own, but for chance.
    files = index.select("file").distinct().count()
    return map_batches(parts.repartition(max(files, 1), "file"), read, "doc_id bigint, start bigint, ids binary")


def read_chosen_records(chosen: DataFrame, folder: str) -> DataFrame:
    """Read single records by their place, in the order of ``chosen``: rows of the index (file, offset, length).

    For shuffled or repeated reads: a task reads its own rows' records only.
    Returns doc_id and ids, as :func:`read_token_records`.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with contextlib.ExitStack() as stack:
            files = {}
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    name = row["file"]
                    if name not in files:
                        if len(files) == _OPEN_FILES:
                            files.pop(next(iter(files))).close()
                        files[name] = stack.enter_context(open_at(folder, name))
                    files[name].seek(row["offset"])
                    (data,) = frames(io.BytesIO(files[name].read(row["length"])), name)
                    doc_id, ids = _parsed(data)
                    rows.append((doc_id, ids))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary()))], names=["doc_id", "ids"])

    return map_batches(chosen.select("file", "offset", "length"), read, "doc_id bigint, ids binary")


def _parsed(data: bytes) -> tuple[int | None, bytes]:
    """A record's doc_id, and its token ids as little-endian unsigned 32-bit integers."""
    width, has_id, doc_id = struct.unpack_from(_HEAD, data)
    return doc_id if has_id else None, np.frombuffer(data, f"<u{width}", offset=struct.calcsize(_HEAD)).astype("<u4").tobytes()


def _records(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    types = (pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names=["doc_id", "start", "ids"])


def tokenize_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents as token records to a new shared folder, and digest what the files hold.

    ``tokenizer_file`` defaults to byte_bpe_50k.json in the folder that
    TOKENIZER_DIR names.  Returns doc_id, start, n_tokens and ids_crc32 (of
    the token ids as little-endian unsigned 32-bit integers).
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = run_root(docs.sparkSession, "token-records")
    write_token_records(docs, folder, tokenizer_file)
    records = read_token_records(docs.sparkSession, folder)
    return records.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token records of all documents, written and read back."""
    return tokenize_documents(table(spark, base_dir, "documents"))
