"""Parquet files of rows that are repeated over runs of evenly spaced instants.

A snapshot history repeats every row hundreds of times.  Each task gets its rows
once, with the run of instants they hold for, and repeats them in columns, which
costs far less than passing every repetition through the tasks as a row.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

#: Rows repeated at once; a run stays within one date, so this bounds the memory of a task.
_SLICE = 1024


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's full address; ``s3a`` is Hadoop's name for S3."""
    if "://" in folder and not folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")


def _repeat(rows: pa.RecordBatch, seconds: int) -> pa.Table:
    """Every row once per instant of its run, without the columns that describe the run."""
    counts = rows.column("instants").to_numpy()
    at = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
    stamps = rows.column("first_instant").cast(pa.int64()).to_numpy()[at] + place * (seconds * 1_000_000)
    columns = {"snapshot_timestamp": pa.array(stamps).cast(pa.timestamp("us", "UTC"))}
    for name in rows.schema.names:
        if name not in ("snapshot_date", "first_instant", "instants"):
            column = rows.column(name)
            columns[name] = (column.dictionary_encode() if pa.types.is_string(column.type) else column).take(pa.array(at))
    return pa.table(columns)


def _write(folder: str, seconds: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        day, writer, names = None, None, []
        try:
            for batch in batches:
                days = batch.column("snapshot_date").cast(pa.int32()).to_numpy()
                cuts = [0, *(np.flatnonzero(np.diff(days)) + 1).tolist(), len(days)]
                for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                    for i in range(start, end, _SLICE):
                        table = _repeat(batch.slice(i, min(_SLICE, end - i)), seconds)
                        if writer is None or day != days[i]:
                            if writer is not None:
                                writer.close()
                            # Every attempt has its own files; only those of finished tasks are listed.
                            day, part = days[i], f"snapshot_date={batch.column('snapshot_date')[i].as_py()}"
                            names.append(f"{part}/{uuid.uuid4().hex}.parquet")
                            files.create_dir(f"{root}/{part}", recursive=True)
                            writer = pq.ParquetWriter(f"{root}/{names[-1]}", table.schema, filesystem=files, compression="zstd")
                        writer.write_table(table)
        finally:
            if writer is not None:
                writer.close()
        yield pa.RecordBatch.from_pydict({"file": pa.array(names, pa.string())})

    return write


def write_runs(rows: DataFrame, folder: str, seconds: int) -> list[str]:
    """Write ``rows`` under ``folder``, each once per instant of its run; returns the files' relative paths.

    A run starts at ``first_instant`` and has ``instants`` instants, ``seconds`` apart and all on
    ``snapshot_date``, by which the files are partitioned.  Rows should come sorted by that date:
    a task starts a new file whenever it changes.  ``folder`` is a full address that all tasks reach.
    """
    return [row.file for row in rows.mapInArrow(_write(folder, seconds), "file string").collect()]
