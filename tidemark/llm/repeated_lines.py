"""Drop lines that many documents share, through a sharded minimal perfect hash.

Lines are counted by hash.  The hashes of lines shared by enough documents are split
into shards of bounded size, and each shard becomes a file: a minimal perfect hash,
and arrays with a fingerprint, the count and the last document of every line.
Documents then probe these arrays; their text is never shuffled and no lines are
joined.  A task holds one batch of text and a few shards at a time.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.perfect_hash import PerfectHash
from tidemark.llm.storage import Workspace, open_folder
from tidemark.llm.text import in_slices
from tidemark.sources.tables import read_table

SHARD_LINES = 1_000_000
_NO_ID = -(2**63)


def _keys(text: str | None, least_length: int) -> tuple[list[bytes], list[int | None]]:
    """The text's lines and, for those long enough, the hash of their trimmed lower-case form."""
    lines, keys = (text or "").encode().split(b"\n"), []
    for line in lines:
        key = line.strip(b" \t\n\x0b\x0c\r").lower()  # bytes: A-Z only
        long = len(key) >= least_length and (key.isascii() or len(key.decode()) >= least_length)
        keys.append(xxhash.xxh3_64_intdigest(key) if long else None)
    return lines, keys


def _line_hashes(least_length: int):
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            keys, ids = [], []
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                own = {k for k in _keys(text.as_py(), least_length)[1] if k is not None}
                keys.extend(own)
                ids.extend([_NO_ID if doc_id is None else doc_id] * len(own))
            yield pa.RecordBatch.from_arrays([pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(ids, pa.int64())], ["line", "id"])

    return hashes


def _write_shard(folder: str):
    def write(table: pa.Table) -> pa.Table:
        keys = table.column("line").to_numpy().view(np.uint64)
        index = PerfectHash.build(keys)
        order = np.argsort(index.find(keys))
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        name, out = uuid.uuid4().hex, io.BytesIO()
        np.savez(
            out, fingerprints=keys[order], counts=table.column("n").to_numpy()[order], last=table.column("last").to_numpy()[order],
            **{f"level{i}": np.packbits(bits) for i, bits in enumerate(index.levels)}, sizes=[len(x) for x in index.levels],
        )
        with files.open_output_stream(f"{root}/{name}") as stream:
            stream.write(out.getbuffer())
        return pa.table({"shard": table.column("shard")[:1], "file": [name]})

    return write


class Shard:
    def __init__(self, folder: str, name: str):
        files, root = open_folder(folder)
        with files.open_input_file(f"{root}/{name}") as source:
            data = np.load(io.BytesIO(source.read()))
        self.index = PerfectHash([np.unpackbits(data[f"level{i}"], count=n).astype(bool) for i, n in enumerate(data["sizes"])])
        self.fingerprints, self.counts, self.last = data["fingerprints"], data["counts"], data["last"]

    def last_document(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are shared lines, and the last document of each."""
        places = self.index.find(keys)
        return (places >= 0) & (self.fingerprints[places] == keys), self.last[places]


@lru_cache(maxsize=4)
def _shard(folder: str, name: str) -> Shard:
    return Shard(folder, name)


def _drop(folder: str, shards: dict[int, str], n_shards: int, least_length: int):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", 16 << 20):
            texts = [_keys(text.as_py(), least_length) for text in batch.column("text")]
            ids = [_NO_ID if i is None else i for i in batch.column("id").to_pylist()]
            places = [(d, k) for d, (_, keys) in enumerate(texts) for k, key in enumerate(keys) if key is not None]
            keys = np.array([texts[d][1][k] for d, k in places], np.uint64)
            owner = np.array([ids[d] for d, _ in places], np.int64)
            gone, of_shard = np.zeros(len(keys), bool), (keys >> np.uint64(1)) % np.uint64(n_shards)
            for shard in np.unique(of_shard).tolist():
                if shard in shards:
                    own = np.flatnonzero(of_shard == shard)
                    shared, last = _shard(folder, shards[shard]).last_document(keys[own])
                    gone[own] = shared & (last != owner[own])
            dropped = [set() for _ in texts]
            for p in np.flatnonzero(gone).tolist():
                dropped[places[p][0]].add(places[p][1])
            kept = [b"\n".join(x for k, x in enumerate(lines) if k not in out) for (lines, _), out in zip(texts, dropped, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array([len(lines) for lines, _ in texts], pa.int64()),
                    pa.array([len(x) for x in dropped], pa.int64()), pa.array([x.decode() for x in kept], pa.large_string()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
                ],
                ["id", "n_lines", "n_dropped", "kept", "kept_sha256"],
            )

    return drop


def drop_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_length: int = 40, least_documents: int = 5
) -> DataFrame:
    """Remove lines of ``least_length`` code points or more that ``least_documents`` documents hold.

    Lines are compared without white space at their ends and with A-Z as a-z.  The
    document with the largest id keeps its copies.  Returns one row per input row:
    id, ``n_lines`` (before), ``n_dropped``, ``kept`` (the remaining text) and its ``kept_sha256``.

    A null or empty text is one empty line and stays as it is.  Every row counts as a
    document; rows that repeat the largest id all keep the line, and a missing id is
    smaller than any other.  An empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "repeated-lines")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    shared = work.store(
        rows.mapInArrow(_line_hashes(least_length), "line long, id long")
        .groupBy("line")
        .agg(F.count("*").alias("n"), F.max("id").alias("last"))
        .where(F.col("n") >= least_documents)
    )
    n_shards, folder = max(1, -(-shared.count() // SHARD_LINES)), work.folder("shards")
    files = work.store(
        shared.withColumn("shard", F.expr(f"shiftrightunsigned(line, 1) % {n_shards}"))
        .groupBy("shard")
        .applyInArrow(_write_shard(folder), "shard long, file string")
    )
    shards = {row.shard: row.file for row in files.collect()}
    return rows.mapInArrow(
        _drop(folder, shards, n_shards, least_length), "id long, n_lines long, n_dropped long, kept string, kept_sha256 string"
    ).withColumnRenamed("id", id_column)


def document_lines(spark, data_dir: str) -> DataFrame:
    """What line deduplication leaves of every document of the whole ``documents`` table."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).drop("kept")
