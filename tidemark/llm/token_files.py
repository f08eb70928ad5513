"""Token ids of whole documents in compact binary files that can be read from any position.

A file holds blocks of ``BLOCK`` ids.  Each block stores its smallest id and the
differences to it, packed at the width that fits ``PERCENTILE`` percent of them;
the others are listed with their places (patched frame of reference).  An index
at the end holds the byte where every block starts and, for every document, its
id and length, so any range of ids is read without the blocks before it.

Layout, little-endian: blocks; then block starts (u64), document ids (i64), lengths
(i64) and null flags of the ids (u8); last the counts of blocks, documents and ids
and the index's start (u64 each).
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.encoding import PieceEncoder
from tidemark.llm.storage import Workspace, open_folder
from tidemark.llm.text import in_slices
from tidemark.sources.tables import read_table

BLOCK, PERCENTILE = 4096, 98
_HEAD, _TAIL = struct.Struct("<IIIB"), struct.Struct("<QQQQ")
_STEP = 1 << 20


def pack_block(ids: np.ndarray) -> bytes:
    """Encode up to ``BLOCK`` ids (uint32)."""
    low = int(ids.min())
    rest = ids - np.uint32(low)
    width = int(np.sort(rest)[(len(rest) - 1) * PERCENTILE // 100]).bit_length()
    outside = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=max(width, 1), bitorder="little")
    packed = np.packbits(bits[:, :width].ravel(), bitorder="little").tobytes()
    exceptions = outside.astype("<u2").tobytes() + rest[outside].astype("<u4").tobytes()
    return _HEAD.pack(len(ids), low, len(outside), width) + packed + exceptions


def unpack_block(data: bytes) -> np.ndarray:
    """The ids of one block."""
    n, low, outside, width = _HEAD.unpack_from(data)
    end = _HEAD.size + (n * width + 7) // 8
    rest = np.zeros(n, "<u4")
    if width:
        bits = np.unpackbits(np.frombuffer(data, np.uint8, end - _HEAD.size, _HEAD.size), count=n * width, bitorder="little")
        octets = np.packbits(bits.reshape(n, width), axis=1, bitorder="little")
        rest.view(np.uint8).reshape(n, 4)[:, : octets.shape[1]] = octets
    if outside:
        places = np.frombuffer(data, "<u2", outside, end)
        rest[places] = np.frombuffer(data, "<u4", outside, end + 2 * outside)
    return rest + np.uint32(low)


class TokenWriter:
    """Writes documents one after the other; only part of a block waits in memory."""

    def __init__(self, stream):
        self.stream, self.waiting, self.held = stream, [], 0
        self.starts, self.doc_ids, self.lengths, self.total = [], [], [], 0

    def add(self, doc_id: int | None, ids: np.ndarray, ends: bool = True) -> None:
        """Append ids; ``ends=False`` says that more of the same document follows."""
        if not self.lengths or self.open_length is None:
            self.doc_ids.append(doc_id)
            self.lengths.append(0)
        self.lengths[-1] += len(ids)
        self.open_length = None if ends else self.lengths[-1]
        self.waiting.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= 64 * BLOCK:
            self._flush(BLOCK)

    open_length = None

    def _flush(self, least: int) -> None:
        ids = np.concatenate([np.empty(0, np.uint32), *self.waiting])
        i = 0
        while len(ids) - i >= least:
            self.starts.append(self.stream.tell())
            self.stream.write(pack_block(ids[i : i + BLOCK]))
            i += BLOCK
        self.waiting, self.held = [ids[i:]], max(0, len(ids) - i)

    def finish(self) -> None:
        self._flush(1)
        start = self.stream.tell()
        known = np.array([0 if i is None else i for i in self.doc_ids], "<i8")
        self.stream.write(np.array(self.starts, "<u8").tobytes() + known.tobytes() + np.array(self.lengths, "<i8").tobytes())
        self.stream.write(bytes(i is None for i in self.doc_ids))
        self.stream.write(_TAIL.pack(len(self.starts), len(known), self.total, start))


class TokenFile:
    """Random access to a written file."""

    def __init__(self, source):
        self.source, size = source, source.size()
        source.seek(size - _TAIL.size)
        blocks, docs, self.total, self.end = _TAIL.unpack(source.read(_TAIL.size))
        source.seek(self.end)
        index = source.read(size - _TAIL.size - self.end)
        self.starts = np.append(np.frombuffer(index, "<u8", blocks), np.uint64(self.end)).astype(np.int64)
        ids = np.frombuffer(index, "<i8", docs, 8 * blocks).tolist()
        self.lengths = np.frombuffer(index, "<i8", docs, 8 * (blocks + docs))
        self.doc_ids = [None if gone else i for i, gone in zip(ids, index[8 * (blocks + 2 * docs) :], strict=True)]

    def ids(self, first: int, end: int) -> np.ndarray:
        """The ids at positions ``first`` to ``end`` of the file."""
        if first >= end:
            return np.empty(0, np.uint32)
        low, high = first // BLOCK, (end - 1) // BLOCK + 1
        self.source.seek(int(self.starts[low]))
        data = memoryview(self.source.read(int(self.starts[high] - self.starts[low])))
        places = self.starts[low : high + 1] - self.starts[low]
        parts = [unpack_block(data[i:j]) for i, j in zip(places[:-1], places[1:], strict=True)]
        return np.concatenate(parts)[first - low * BLOCK : end - low * BLOCK]


def _write(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.shared(tokenizer)
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        # Every attempt has its own file; only those of finished tasks reach the list of files.
        name, end = f"{uuid.uuid4().hex}.ids", np.array([end_id], np.uint32)
        with files.open_output_stream(f"{root}/{name}") as stream:
            writer = TokenWriter(stream)
            for batch in in_slices(batches, "text"):
                for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                    for part in encoder.encode(text.as_py() or ""):
                        writer.add(doc_id, part, ends=False)
                    writer.add(doc_id, end)
            writer.finish()
        if writer.lengths:
            yield pa.RecordBatch.from_pydict(
                {"part": [TaskContext.get().partitionId()], "file": [name], "docs": [len(writer.lengths)], "ids": [writer.total]}
            )

    return write


def write_token_files(
    docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
    end_id: int = 0, folder: str | None = None,
) -> DataFrame:
    """Encode whole documents in ascending id order and write their ids, ``end_id`` after each.

    ``tokenizer_file`` is a byte-level BPE in the ``tokenizers`` library's JSON format,
    read where Spark's driver runs.  Returns the list of files: ``part`` (their order),
    ``file``, ``docs``, ``ids`` and ``start``, the number of ids in the files before.

    A null text counts as empty and gives only ``end_id``.  Rows without an id come
    first; repeated ids stay next to each other, ordered by text.  An empty table
    gives no files.
    """
    work = Workspace(docs.sparkSession, "tokens")
    folder = folder or work.folder("ids")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    parts = work.store(
        rows.repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(_write(folder, tokenizer, end_id), "part long, file string, docs long, ids long")
    )
    return parts.selectExpr(
        f"'{folder}' AS folder", "*", "coalesce(sum(ids) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start"
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            files, root = open_folder(row["folder"])
            with files.open_input_file(f"{root}/{row['file']}") as source:
                file = TokenFile(source)
                ends = np.cumsum(file.lengths)
                sums, held, low = [], np.empty(0, np.uint32), 0
                for length, end in zip(file.lengths.tolist(), ends.tolist(), strict=True):
                    crc, at = 0, end - length
                    while at < end:
                        if at >= low + len(held):
                            low, held = at, file.ids(at, min(at + _STEP, file.total))
                        part = held[at - low : end - low]
                        crc = zlib.crc32(part.astype("<u4").tobytes(), crc)
                        at += len(part)
                    sums.append(crc)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(file.doc_ids, pa.int64()), pa.array(row["start"] + ends - file.lengths),
                        pa.array(file.lengths), pa.array(sums, pa.int64()),
                    ],
                    ["id", "start", "n_tokens", "ids_crc32"],
                )


def read_token_files(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per stored document: id, ``start`` among all ids, ``n_tokens`` and ``ids_crc32``, from the files' ids."""
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "file").mapInArrow(_digest, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_column)


def document_tokens(spark, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token files and read them back."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file))
