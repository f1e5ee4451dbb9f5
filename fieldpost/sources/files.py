"""Read a folder of input files as a DataFrame with one row per file, including empty files.

The columns are ``file_id``, ``file_name``, ``path``, ``modificationTime``, ``length`` and ``content``.
``file_id`` defines the delivery order. A file named ``<number>__<anything>`` uses that number as its ID.
Otherwise, the ID is derived from the modification time in seconds and a checksum of the file name.
"""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    inline,
    lit,
    regexp_extract,
    sha2,
    shiftleft,
    shiftright,
    substring_index,
    timestamp_millis,
    unix_seconds,
)

from fieldpost.functions.arrays import nested_literal
from fieldpost.storage import HadoopPath

# Input and output type of the ``mapInArrow`` functions that read or write files inside tasks.
Batches = Iterator[pa.RecordBatch]

NUMBER_SEPARATOR = "__"
LARGE_FILE_SETTING = "spark.fieldpost.largeFileBytes"
DEFAULT_LARGE_FILE_BYTES = 2 << 20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def scan_files(
    spark: SparkSession, folder: str, extension: str | None = None
) -> DataFrame:
    """Scan the non-empty files in ``folder``, optionally filtered by a case-insensitive ``extension``."""
    reader = spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _deliveries(
        reader.load(
            folder,
            pathGlobFilter=_case_insensitive_glob(extension) if extension else "*",
        )
    )


def scan_files_including_empty(
    spark: SparkSession, folder: str, extension: str
) -> DataFrame:
    """Scan all files in ``folder`` with ``extension``, so empty files are rejected rather than silently skipped."""
    return scan_files(spark, folder, extension).unionByName(
        empty_files(spark, folder, extension)
    )


def empty_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Return the zero-byte files from the folder listing. Spark's batch and streaming readers skip them."""
    visible_glob = f"[!._]{_case_insensitive_glob(extension)}"
    entries = [
        {"path": path, "written": mtime_ms}
        for path, mtime_ms in HadoopPath(spark, folder).empty_files().items()
        if fnmatchcase(path.rpartition("/")[2], visible_glob)
    ]
    files = spark.range(0, int(bool(entries)), numPartitions=1).select(
        inline(nested_literal(entries, "array<struct<path: string, written: bigint>>"))
    )
    columns = {
        "modificationTime": timestamp_millis("written"),
        "length": lit(0),
        "content": lit(b""),
    }
    return _deliveries(files.withColumns(columns))


def stream_files(
    spark: SparkSession, folder: str, extension: str, files_per_batch: int
) -> DataFrame:
    """Read the same files as ``scan_files`` as a stream that emits each file once."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _deliveries(
        reader.load(
            folder,
            pathGlobFilter=_case_insensitive_glob(extension),
            maxFilesPerTrigger=files_per_batch,
        )
    )


def get_large_file_bytes(spark: SparkSession) -> int:
    """Return the size threshold above which a file's records are distributed across tasks before parsing."""
    return int(spark.conf.get(LARGE_FILE_SETTING, str(DEFAULT_LARGE_FILE_BYTES)))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """The most that one task reads of a file that Spark can split: ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def split_by_size(files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the regular files and the large files (``None`` if there are none). A folder is listed, not read."""
    is_large = col("length") > get_large_file_bytes(files.sparkSession)
    large_files = files.filter(is_large)
    return (
        (files.filter(~is_large), large_files) if large_files.count() else (files, None)
    )


def content_digest() -> Column:
    """Return a ``digest`` column with the SHA-256 hash of the file content, for detecting duplicates."""
    return sha2("content", 256).alias("digest")


def _case_insensitive_glob(extension: str) -> str:
    return "*." + "".join(f"[{letter.lower()}{letter.upper()}]" for letter in extension)


def _deliveries(files: DataFrame) -> DataFrame:
    file_name = substring_index("path", "/", -1)
    explicit_id = regexp_extract(
        file_name, rf"\A(-?\d+){NUMBER_SEPARATOR}", 1
    ).try_cast("bigint")
    fallback_id = shiftleft(unix_seconds("modificationTime"), 31) + shiftright(
        crc32(file_name), 1
    )
    file_id = coalesce(explicit_id, fallback_id).alias("file_id")
    return files.select(
        file_id,
        file_name.alias("file_name"),
        "path",
        "modificationTime",
        "length",
        "content",
    )
