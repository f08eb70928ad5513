"""Intermediate tables and files in the folder that the whole cluster shares."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_folder


class Workspace:
    """A fresh shared folder for one run; every stored table survives lost executors."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.root, self._tables = spark, run_folder(spark, label), 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and read it back, so later steps neither recompute nor lose it."""
        self._tables += 1
        path = f"{self.root}/{self._tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's address (local, HDFS or an object store)."""
    if "://" in uri:
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri.removeprefix("file:")
