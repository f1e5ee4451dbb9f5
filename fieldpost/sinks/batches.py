"""Parquet tables written incrementally in numbered batches.

Each batch is published atomically under its ID, so writes are idempotent: replaying a batch overwrites it
instead of duplicating its rows. A batch that depends on earlier state reads the state ``before`` its own ID,
and therefore computes the same rows on every retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from fieldpost.operators.groups import last_row_per_group
from fieldpost.operators.skew import bloom_filter_rows
from fieldpost.storage import HadoopPath, materialize, atomic_publish, read_published

_COMPACTED_PREFIX = "folded_"


class BatchTable:
    """An append-only table with one ``batch=<id>`` partition directory per batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._partition_by = partition_by
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of published batches, optionally only those less than ``before``."""
        names = HadoopPath(self._spark, self._path).child_names()
        batch_ids = (
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Publish a batch atomically and return its rows, read back from storage."""
        typed_df = df.to(self._schema)
        with atomic_publish(
            self._spark, f"{self._path}/batch={batch_id}"
        ) as staging_path:
            typed_df.write.mode("append").partitionBy(*self._partition_by).parquet(
                staging_path
            )
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single published batch."""
        return read_published(
            self._spark, f"{self._path}/batch={batch_id}", self._schema
        )

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, for tables where each batch is a full snapshot."""
        batch_ids = self.batches(before)
        return (
            self.read_batch(batch_ids[-1]) if batch_ids else self._no_rows(self._schema)
        )

    def read(self, before: int | None = None, after: int = -1) -> DataFrame:
        """Read all batches, or those strictly between ``after`` and ``before``, including the ``batch`` column."""
        batch_paths = [
            f"{self._path}/batch={batch_id}"
            for batch_id in self.batches(before)
            if batch_id > after
        ]
        schema = StructType([*self._schema, StructField("batch", LongType())])
        if not batch_paths:
            return self._no_rows(schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*batch_paths)
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        """Return a DataFrame that Catalyst treats as an empty relation, so joins against it are eliminated."""
        return (
            self._spark.range(1)
            .select(lit(None).cast(schema).alias("row"))
            .select("row.*")
            .limit(0)
        )


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each batch writes only changed rows. Every ``fold_every`` batches, those files are compacted into one sorted
    segment, every ``fold_every`` such segments into a larger one, and so on. This tiered compaction keeps write
    amplification logarithmic, while reads open few segments and skip row groups outside the requested key range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        fold_every: int = 8,
    ):
        if fold_every < 2:
            raise ValueError(f"fold_every must be at least 2, not {fold_every}")
        row_schema = StructType.fromDDL(schema)
        self._spark = spark
        self._path = path
        self._fold_every = fold_every
        self._keys = list(keys)
        self._columns = row_schema.fieldNames()
        self._change = StructType([*row_schema, StructField("removed", BooleanType())])

    def write(
        self, batch_id: int, df: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert one row per changed key and return the changes, read back from storage.

        A key is deleted if its row has ``removed`` set to true, or if it is in ``replacing`` but not in ``df``.
        """
        changes = (
            df if "removed" in df.columns else df.withColumn("removed", lit(False))
        )
        if replacing is not None:
            changes = changes.join(
                replacing.select(*self._keys), self._keys, "full"
            ).fillna(True, ["removed"])
        written, level = self._level(0).write(batch_id, changes), 0
        while (batch_id + 1) % self._fold_every ** (level + 1) == 0:
            level += 1
        if level:
            prior_segments = self._segments(batch_id)
            to_compact = [
                versions
                for segment_level, versions in prior_segments.items()
                if segment_level < level
            ]
            latest = self._latest(
                reduce(
                    DataFrame.unionByName,
                    to_compact,
                    written.withColumn("batch", lit(batch_id)),
                )
            )
            # Retain tombstones for as long as an older segment may still contain the key.
            compacted = (
                latest
                if len(to_compact) < len(prior_segments)
                else latest.filter(~col("removed"))
            )
            self._level(level).write(batch_id, compacted.orderBy(*self._keys))
        return written

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        ``only`` restricts the read to the given key values and must include at least the first key column. Other rows
        are filtered out during the scan, so shuffle size scales with ``only`` rather than with the table.
        """
        segments = list(self._segments(before).values())
        if not segments:
            return self._level(0).read(before).select(*self._columns)
        versions = reduce(DataFrame.unionByName, segments)
        if only is not None:
            only = materialize(only.distinct())
            leading_key = self._keys[0]
            versions = bloom_filter_rows(
                versions.filter(
                    col(leading_key).between(
                        *only.agg(F.min(leading_key), F.max(leading_key)).first()
                    )
                ),
                only,
            )
        current = self._latest(versions).filter(~col("removed"))
        return (
            current if only is None else current.join(only, only.columns, "left_semi")
        ).select(*self._columns)

    def _level(self, level: int) -> BatchTable:
        name = f"{_COMPACTED_PREFIX}{level}" if level else "changes"
        return BatchTable(self._spark, f"{self._path}/{name}", self._change)

    def _segments(self, before: int | None) -> dict[int, DataFrame]:
        """Read the minimal set of segments covering all batches preceding ``before``, keyed by compaction level."""
        names = HadoopPath(self._spark, self._path).child_names()
        levels = [
            int(name.removeprefix(_COMPACTED_PREFIX))
            for name in names
            if name.startswith(_COMPACTED_PREFIX)
        ]
        segments, last_covered_id = {}, -1
        for level in sorted([0, *levels], reverse=True):
            table = self._level(level)
            if (
                last_batch_id := max(table.batches(before), default=-1)
            ) > last_covered_id:
                segments[level], last_covered_id = (
                    table.read(before, after=last_covered_id),
                    last_batch_id,
                )
        return segments

    def _latest(self, versions: DataFrame) -> DataFrame:
        value_cols = [name for name in versions.columns if name not in self._keys]
        return last_row_per_group(versions, self._keys, value_cols, ["batch"])
