"""Helpers for transferring data to and from Python workers with bounded memory."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldpost.llm.batches import from_binary

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_BATCH_BYTES = "8m"
_SUMMED_BYTES_PER_TASK = 16 << 20
_MIN_FAN_IN = 8


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless the session already configures a size.

    Several copies of each batch are held off-heap, so Spark's default uses about 200 MB per core.
    """
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, _BATCH_BYTES)
    )


def sum_over_partitions(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum, elementwise, the arrays of ``size`` doubles that ``aggregate_partition`` returns for each partition.

    Uses tree aggregation, so the driver collects at most 16 MB (or one array, if larger) for any number of partitions.
    """

    def map_partitions(
        func: Callable[[Iterator[pa.RecordBatch]], np.ndarray], source_df: DataFrame
    ) -> DataFrame:
        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if (values := func(batches)).any():
                yield pa.record_batch({"values": [values.tobytes()]})

        return source_df.mapInArrow(apply, "values binary")

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size)
        for batch in batches:
            for values in from_binary(batch["values"], np.float64)[0].reshape(-1, size):
                total += values
        return total

    partial_sums_df = map_partitions(aggregate_partition, df)
    n_partitions = df.rdd.getNumPartitions()
    arrays_per_task = max(_SUMMED_BYTES_PER_TASK // (8 * size), 1)
    while n_partitions > arrays_per_task:
        n_partitions = math.ceil(n_partitions / max(arrays_per_task, _MIN_FAN_IN))
        partial_sums_df = map_partitions(
            sum_batches, partial_sums_df.repartition(n_partitions)
        )
    return sum_batches(partial_sums_df.toArrow().to_batches())
