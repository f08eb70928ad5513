"""Batch and streaming reads of Parquet inputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str, **options: str) -> DataFrame:
    """Incremental read of ``<data_dir>/<name>.parquet`` with its fixed schema.

    A file source needs a folder to watch, so a single-file table is matched
    by a pattern anchored at its folder; new files matching it are picked up
    by later micro-batches.
    """
    base = data_dir.rstrip("/")
    path = f"{base}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).options(**options)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("basePath", base).parquet(path + "*")


def file_stream(
    spark: SparkSession, path: str, input_format: str, schema: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Incremental read of new files under ``path`` in any file format, with a fixed schema."""
    return spark.readStream.format(input_format).schema(schema).options(**(options or {})).load(path)
