"""Lake tables on plain Parquet folders.

Append-only tables (bronze, quarantine, alerts) grow by partition.  Keyed
tables (silver, gold, progress) are change tables: every load writes the rows
it accepted into its own ``batch_id`` partition, replacing only that
partition, so a retried load rewrites its own output and never duplicates it.
The current state is the newest change per key; a past state is the same
query over the loads committed by then.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.dedup import latest_per_key
from tidemark.operators.history import snapshot_history
from tidemark.sources.run_files import write_runs

BATCH_ID = "batch_id"
COMMITTED_AT = "committed_at"

AUDIT_TABLE = "mngt.load_audit"
COMPACTIONS_TABLE = "mngt.compactions"
PROGRESS_TABLE = "mngt.control_proc_params"
PROGRESS_KEYS = ("param_group", "param_name")
AUDIT_SCHEMA = "table_name string, version bigint, committed_at timestamp, operation string, num_output_rows bigint"


class Lake:
    """Table names (``layer.table``) mapped to folders under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Schemas of the tables: one without rows has no file to infer them from.
        self._schemas: dict[str, StructType] = {}

    def path(self, table: str) -> str:
        layer, name = table.split(".", 1)
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, query_name: str) -> str:
        return f"{self.root}/_checkpoints/{query_name}"

    def _file(self, path: str):
        """The cluster's file system and a path in it."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def exists(self, table: str) -> bool:
        fs, path = self._file(self.path(table))
        return fs.exists(path)

    def _remember(self, table: str, schema: StructType) -> None:
        """Keep a table's schema beside the data, for sessions to come."""
        if self._schemas.get(table) != schema:
            fs, path = self._file(f"{self.root}/_schemas/{table}.json")
            out = fs.create(path, True)
            out.write(bytearray(schema.json(), "utf-8"))
            out.close()
            self._schemas[table] = schema

    def declare(self, table: str, schema: StructType) -> None:
        """Make a table that may stay without rows, so that others can read and stream it."""
        if not self.exists(table):
            fs, path = self._file(self.path(table))
            fs.mkdirs(path)
            self._remember(table, schema)

    def _schema(self, table: str) -> StructType | None:
        if table not in self._schemas:
            fs, path = self._file(f"{self.root}/_schemas/{table}.json")
            if not fs.exists(path):
                return None
            source = fs.open(path)
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
            source.close()
            self._schemas[table] = StructType.fromJson(json.loads(text))
        return self._schemas[table]

    def read(self, table: str) -> DataFrame:
        known = self._schema(table)
        reader = self.spark.read if known is None else self.spark.read.schema(known)
        return reader.parquet(self.path(table))

    # ------------------------------------------------------------ writes

    def append(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = (), options: dict[str, str] | None = None
    ) -> None:
        self._remember(table, df.schema)
        writer = df.write.mode("append").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))

    def append_runs(self, runs: DataFrame, table: str, schema: StructType, seconds: int) -> None:
        """Append rows that are each repeated over a run of instants (see ``write_runs``).

        The files are written aside and moved into the table once all are complete, so a
        failed load leaves no rows behind.
        """
        self.declare(table, schema)
        store, staged = self._file(f"{self.root}/_staging/{uuid.uuid4().hex}")
        files = write_runs(runs, store.makeQualified(staged).toString(), seconds)
        for name in files:
            _, source = self._file(f"{staged.toString()}/{name}")
            _, target = self._file(f"{self.path(table)}/{name}")
            store.mkdirs(target.getParent())
            if not store.rename(source, target):
                raise OSError(f"cannot move {source.toString()} to {target.toString()}")
        store.delete(staged, True)

    def replace_partitions(self, df: DataFrame, table: str, partition_by: Sequence[str], gather: bool = True) -> None:
        """Overwrite only the partitions present in ``df`` (idempotent retries).

        Rows are gathered by partition first, so each gets a few files however many tasks wrote.
        Without ``gather`` every task writes its own rows, which suits large loads of one partition.
        """
        self._remember(table, df.schema)
        (
            (df.hint("rebalance", *partition_by) if gather else df).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(table))
        )

    def overwrite(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
        self._remember(table, df.schema)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))

    def write_changes(self, df: DataFrame, table: str, batch_id: int, committed_at: datetime | str) -> None:
        """Store one load of a keyed table in its own partition."""
        stamped = df.withColumn(COMMITTED_AT, F.lit(committed_at).cast("timestamp")).withColumn(
            BATCH_ID, F.lit(batch_id).cast("bigint")
        )
        self.replace_partitions(stamped, table, [BATCH_ID])

    def current(self, table: str, keys: Sequence[str], order: Sequence[Column] = ()) -> DataFrame:
        """Current rows of a keyed table: per key the newest change under ``order``, then batch.

        Only batches from the last compaction on are read (a partition filter),
        so the cost follows the live rows, not the whole history.
        """
        changes = self.read(table)
        base = self.compaction_base(table)
        if base is not None:
            changes = changes.where(F.col(BATCH_ID) >= F.lit(base))
        return state_of(changes, keys, order)

    def compaction_base(self, table: str) -> int | None:
        """The batch holding the table's last compacted state, if any (one small read)."""
        if not self.exists(COMPACTIONS_TABLE):
            return None
        row = self.read(COMPACTIONS_TABLE).where(F.col("table_name") == table).agg(F.max(BATCH_ID)).first()
        return row[0] if row else None

    def compact(
        self, table: str, keys: Sequence[str], order: Sequence[Column], batch_id: int, committed_at: datetime | str
    ) -> None:
        """Write the current state as one new batch and make it the base of later reads.

        Earlier batches stay in place, so reads as of a past instant still see
        them; the compacted batch is committed now and is invisible to those reads.
        """
        live = self.current(table, keys, order)
        self.write_changes(live, table, batch_id, committed_at)
        marker = self.spark.createDataFrame([(table, batch_id)], "table_name string, batch_id bigint")
        self.replace_partitions(marker.withColumn("_table", F.col("table_name")), COMPACTIONS_TABLE, ["_table"])

    def record_load(
        self, table: str, version: int, committed_at: datetime | str, operation: str, rows: int | None
    ) -> None:
        """Add one commit to the load audit (replaces a retried commit of the same version)."""
        row = self.spark.createDataFrame(
            [(table, version, None, operation, rows)], AUDIT_SCHEMA
        ).withColumn(COMMITTED_AT, F.lit(committed_at).cast("timestamp"))
        self.replace_partitions(row.withColumn("_table", F.col("table_name")), AUDIT_TABLE, ["_table", "version"])

    def snapshot(
        self, source: str, target: str, keys: Sequence[str], minutes: int, now: str, order: Sequence[Column] = ()
    ) -> int:
        """Catch up the snapshot history of a keyed table; returns the instants inserted.

        Every grid instant that the stored history lacks is written, partitioned
        by snapshot date, so a rerun inserts nothing, also if the progress value
        was lost.  ``order`` decides between loads of a key as in ``current``.
        """
        snaps = self.absent_instants(snapshot_history(self.read(source), keys, minutes, order=order), target)
        staged = snaps.withColumn("process_timestamp", F.lit(now).cast("timestamp")).persist()
        try:
            stats = staged.agg(F.countDistinct("snapshot_timestamp"), F.max("snapshot_timestamp")).first()
            if not stats[0]:
                return 0
            self.append(staged, target, ["snapshot_date"], {"compression": "zstd"})
        finally:
            staged.unpersist()
        self.store_progress("history", f"history:{target}", str(stats[1]), now)
        return stats[0]

    def absent_instants(self, rows: DataFrame, history: str) -> DataFrame:
        """Rows whose ``snapshot_timestamp`` the stored history does not have yet."""
        if not self.exists(history):
            return rows
        return rows.join(self.read(history).select("snapshot_timestamp").distinct(), "snapshot_timestamp", "left_anti")

    def store_progress(self, group: str, name: str, value: str, at: str | Column) -> None:
        """Store one progress value; other names, of the same group too, keep theirs."""
        row = self.spark.range(1).select(
            F.lit(value).alias("param_value"),
            (at if isinstance(at, Column) else F.lit(at)).cast("timestamp").alias("update_ts"),
            F.lit(group).alias("param_group"),
            F.lit(name).alias("param_name"),
        )
        self.replace_partitions(row, PROGRESS_TABLE, PROGRESS_KEYS)

    def audit(self) -> DataFrame:
        return self.read(AUDIT_TABLE).select(
            "table_name", F.col("version").cast("bigint").alias("version"), COMMITTED_AT, "operation", "num_output_rows"
        )


def state_of(changes: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()) -> DataFrame:
    """Newest change per key (``order`` first, then the later batch); bookkeeping columns dropped."""
    latest = latest_per_key(changes, keys, list(order) + [F.col(BATCH_ID).desc()])
    return latest.drop(BATCH_ID, COMMITTED_AT)


def state_as_of(changes: DataFrame, keys: Sequence[str], at: Column, order: Sequence[Column] = ()) -> DataFrame:
    """The table as it stood at instant ``at``: only loads committed by then count."""
    return state_of(changes.where(F.col(COMMITTED_AT) <= at), keys, order)
