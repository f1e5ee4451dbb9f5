"""Shared streaming utilities: the change feed source and the base class for checkpointed jobs.

Changes can arrive weeks late and must still be counted, so no job sets a watermark.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldpost.settings import Run
from fieldpost.sources.tables import table_path
from fieldpost.storage import scratch_scope

FEED_SCHEMA = (
    "update_id bigint, request_id string, item_code string, rep_code bigint, division_code bigint, status string, "
    "rto_reason string, docket_no string, transporter string, changed_at timestamp_ntz, logged_at timestamp_ntz"
)
FILES_PER_BATCH = 1_000

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_feed_stream(
    spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read ``status_updates`` as a stream, whether it is a single file or a directory that receives new files."""
    # A file stream requires a directory or a glob. The braces turn the name into a glob that matches only itself.
    path_glob = table_path(tables_dir, "{status_updates}")
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path_glob)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables under ``streams/<name>`` in the output directory.

    On restart, Spark replays the unfinished micro-batch with the same batch ID, and the tables overwrite
    that batch's earlier output. Writes are therefore idempotent, and no rows are lost or duplicated.
    """

    name: str

    def __init__(self, spark: SparkSession, run: Run):
        self.spark, self._every = spark, run.every
        self.folder = f"{run.placed(spark).out}/streams/{self.name}"

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations. An aggregation here emits only the rows updated by each micro-batch."""
        return source

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, source: DataFrame) -> StreamingQuery:
        """Start the query in the background, resuming from its checkpoint.

        State is never evicted, so it is stored off-heap in RocksDB unless the session configures a state store provider.
        """
        self.spark.conf.set(
            STATE_STORE_SETTING,
            self.spark.conf.get(STATE_STORE_SETTING, _ROCKSDB_PROVIDER),
        )
        writer = (
            self.prepare(source)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_and_tidy)
        )
        writer_with_trigger = (
            writer.trigger(processingTime=self._every)
            if self._every
            else writer.trigger(availableNow=True)
        )
        return writer_with_trigger.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all data that arrived since the last run and return the result. Runs until stopped if ``Run.every`` is set."""
        self.start(source).awaitTermination()
        return self.result()

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch and delete its scratch tables, so that they do not accumulate in a long-running stream."""
        with scratch_scope(self.spark):
            self.apply(batch_df, batch_id)
