"""Utilities for the cluster's shared file system: scratch tables and atomic publishing of output."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from contextvars import ContextVar
from copy import copy
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
_HUGE_METHOD_LIMIT_BYTES = 8000

# Opening a file takes about as long as parsing this much text. Spark's default of 4 MiB suits columnar files.
_TEXT_OPEN_COST_BYTES = 128 << 10

_scratch_dir_name = ContextVar("scratch_name", default="fieldpost")

# Maps (session, config key) to the original value and the reference count of active overrides.
_conf_overrides: dict[tuple[SparkSession, str], tuple[str, int]] = {}
_conf_lock = threading.Lock()


class HadoopPath:
    """A path on any Hadoop-compatible file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._path_class(path)
        self._fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(jvm_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> HadoopPath:
        return self._at(self._path_class(f"{self}/{child}"))

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> HadoopPath:
        return self._at(self._path.getParent())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def child_names(self) -> list[str]:
        return [entry.getPath().getName() for entry in self._entries()]

    def empty_files(self) -> dict[str, int]:
        """Map the path of each zero-byte file in this directory to its modification time in epoch milliseconds."""
        entries = (
            entry for entry in self._entries() if not entry.getLen() and entry.isFile()
        )
        return {
            entry.getPath().toString(): entry.getModificationTime() for entry in entries
        }

    def write_text(self, text: str) -> None:
        with closing(self._fs.create(self._path)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when the file or directory is rewritten. Only metadata is read."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return f"{self}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"

    def move_to(self, target: HadoopPath) -> None:
        target.parent.create()
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[HadoopPath]:
        """Create a uniquely named subdirectory, and delete it on exit if it still exists."""
        child = self / _unique_name(prefix)
        child.create()
        try:
            yield child
        finally:
            self._fs.delete(child._path, True)

    def _at(self, path: object) -> HadoopPath:
        """Wrap another JVM path on the same file system."""
        other = copy(self)
        other._path = path
        return other

    def _entries(self) -> Sequence:
        return self._fs.listStatus(self._path) if self.exists() else []


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory configured for data that must survive executor loss."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldpost-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{_scratch_dir_name.get()}/{_unique_name(prefix)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a temporary directory that is deleted on exit. Save results before exiting."""
    with HadoopPath(spark, get_shared_dir(spark)).temporary_child(
        "fieldpost"
    ) as scratch_dir:
        token = _scratch_dir_name.set(scratch_dir.name)
        try:
            yield
        finally:
            _scratch_dir_name.reset(token)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    This computes the result once, truncates its lineage and lets it survive executor loss. Spark also
    knows its actual size, so a join broadcasts it only if it is under the broadcast threshold.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def concurrent_partition_writes(
    spark: SparkSession, n_folders: int
) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers for tasks that write to at most ``n_folders`` partition directories.

    This avoids sorting each task's rows by partition first. The config is session-wide and must not be restored
    between the planning and execution of a write, so partitioned writes in other threads should use this context too.
    """
    # Spark falls back to sorting as soon as the limit is reached, not when it is exceeded.
    return _override_conf(
        spark, "spark.sql.maxConcurrentOutputFileWriters", n_folders + 1
    )


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit whole-stage codegen to methods that are small enough for the JVM to JIT-compile."""
    return _override_conf(
        spark, "spark.sql.codegen.hugeMethodLimit", _HUGE_METHOD_LIMIT_BYTES
    )


def pack_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the file open cost, so that scans pack small files up to the usual partition size."""
    return _override_conf(
        spark, "spark.sql.files.openCostInBytes", _TEXT_OPEN_COST_BYTES
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory. Faster than ``materialize`` for wide rows that are read in full."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


@contextmanager
def atomic_publish(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an empty staging directory that replaces ``path`` if the block succeeds.

    Readers see either the old or the new version, never partial output. The old version is not deleted: it
    is archived under ``_replaced`` next to ``path``, which table scans ignore.
    """
    target = HadoopPath(spark, path)
    with target.parent.temporary_child("_staging") as staging_dir:
        yield str(staging_dir)
        backup = _get_backup_path(target)
        if target.exists():
            _archive_backup(backup)
            target.move_to(backup)
        try:
            staging_dir.move_to(target)
        except Exception:
            if backup.exists():
                backup.move_to(target)
            raise
        _archive_backup(backup)


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically replace the Parquet table at ``path`` and read it back."""
    with atomic_publish(df.sparkSession, path) as staging_dir:
        df.write.mode("append").partitionBy(*partition_by).parquet(staging_dir)
    return read_published(df.sparkSession, path, df.schema)


def read_published(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a published table, falling back to its backup if a publish was interrupted between the two renames."""
    table_dir = HadoopPath(spark, path)
    if not table_dir.exists() and _get_backup_path(table_dir).exists():
        table_dir = _get_backup_path(table_dir)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(str(table_dir))


@contextmanager
def _override_conf(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    """Temporarily override a Spark config. If blocks overlap, the first to enter sets it and the last to exit restores it."""
    key = spark, setting
    with _conf_lock:
        original_value, ref_count = _conf_overrides.get(key) or (
            spark.conf.get(setting),
            0,
        )
        if not ref_count:
            spark.conf.set(setting, value)
        _conf_overrides[key] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _conf_lock:
            _, ref_count = _conf_overrides.pop(key)
            if ref_count > 1:
                _conf_overrides[key] = original_value, ref_count - 1
            else:
                spark.conf.set(setting, original_value)


def _get_backup_path(target: HadoopPath) -> HadoopPath:
    return target.parent / f"_replaced/{target.name}/outgoing"


def _archive_backup(backup: HadoopPath) -> None:
    if backup.exists():
        backup.move_to(backup.parent / _unique_name("until"))


def _unique_name(prefix: str) -> str:
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
