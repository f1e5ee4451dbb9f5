"""Partition a corpus into shards of equal byte size using histogram sort.

Splitters are computed without shuffling any documents. All partitions count the exact bytes between candidate key
boundaries, and each interval is refined until its splitters are within tolerance of their target byte offsets. The
documents are then shuffled once. See Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993).
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    row_number,
    shiftright,
    xxhash64,
)

from fieldpost.functions.arrays import count_below, nested_literal
from fieldpost.llm.rows import passthrough_struct
from fieldpost.operators.skew import get_shuffle_partitions
from fieldpost.storage import materialize, publish_table

_ID_BYTES = 8
_PROBE_BITS = 8
_RANGES_PER_TASK = 4
_ADDED_COLUMNS = ("size", "shard", "slot")


@dataclass(frozen=True, order=True)
class _Splitter:
    """A boundary just before (side -1) or just after (side 1) a sort key, with the exact number of preceding rows."""

    key: int
    tie: int
    side: int
    rows_below: int


@dataclass(frozen=True)
class _Interval:
    """A histogram bucket. ``low`` and ``high`` bound the ``(key, tie)`` values of its rows."""

    low: tuple[int, int]
    high: tuple[int, int]
    bytes_below: int
    rows_below: int
    n_bytes: int
    n_rows: int

    @classmethod
    def counted(cls, row: Row, bytes_below: int = 0, rows_below: int = 0) -> _Interval:
        return cls(
            tuple(row.low),
            tuple(row.high),
            bytes_below,
            rows_below,
            row.n_bytes,
            row.n_rows,
        )

    @property
    def open_bits(self) -> int:
        """The number of low-order bits of the 128-bit ``(key, tie)`` that can vary within this interval."""
        key_bits, tie_bits = (
            ((low ^ high) % (1 << 64)).bit_length()
            for low, high in zip(self.low, self.high)
        )
        return 64 + key_bits if key_bits else tie_bits

    def distance(self, target_offset: float) -> float:
        return min(
            target_offset - self.bytes_below,
            self.bytes_below + self.n_bytes - target_offset,
        )

    def nearer_end(self, target_offset: float) -> _Splitter:
        if target_offset - self.bytes_below <= self.n_bytes / 2:
            return _Splitter(*self.low, -1, self.rows_below)
        return _Splitter(*self.high, 1, self.rows_below + self.n_rows)


def shard_by_bytes(
    docs: DataFrame, n_shards: int, key: Column | None = None, tolerance: float = 0.001
) -> DataFrame:
    """Range-partition ``docs`` by ``key`` and ``doc_id`` into ``n_shards`` sorted shards of nearly equal byte size.

    key: an integer sort key. The default, a hash of the text, randomizes the order and keeps duplicate texts adjacent.
    tolerance: maximum deviation of a boundary from its target, as a fraction of one shard. Documents are never split,
        so half the largest document's size is always allowed. Rows sharing a key are split across shards only when
        neither end of the group is within tolerance.

    Adds these columns to ``docs``, replacing any with the same name: ``size`` (UTF-8 bytes of the text, plus 8 for
    the id), ``shard`` (zero-based) and ``slot`` (a contiguous, zero-based row number within the shard).

    Null text counts as zero bytes, and a null key or ``doc_id`` sorts as 0. Rows that tie on both share a shard but
    get distinct slots. A text larger than two shards can leave a shard empty. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError(f"shards must be positive, not {n_shards}")
    keyed_df = docs.select(
        passthrough_struct(docs, _ADDED_COLUMNS),
        coalesce(
            (xxhash64("text") if key is None else key).cast("bigint"), lit(0)
        ).alias("key"),
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias("tie"),
        (coalesce(octet_length("text"), lit(0)).cast("bigint") + _ID_BYTES).alias(
            "size"
        ),
    )
    # Looser splitters within each shard have known row offsets, so multiple tasks can number its rows in parallel.
    n_ranges = _RANGES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    shard_splitters, range_splitters = _find_splitters(
        materialize(keyed_df.drop("row")), n_shards, n_ranges, tolerance
    )
    splitters = sorted({*shard_splitters, *range_splitters})

    shard_starts = [0, *(splitter.rows_below for splitter in shard_splitters)]
    range_starts = [{"shard": 0, "slot": 0}]
    for splitter in splitters:
        shard = bisect_right(shard_splitters, splitter)
        range_starts.append(
            {"shard": shard, "slot": splitter.rows_below - shard_starts[shard]}
        )
    range_start = nested_literal(
        range_starts, "array<struct<shard: int, slot: bigint>>"
    )[col("range")]
    slot = (
        range_start["slot"]
        + row_number().over(Window.partitionBy("range").orderBy("key", "tie"))
        - 1
    )
    bounds = nested_literal(
        [(splitter.key, splitter.tie, splitter.side) for splitter in splitters],
        "array<array<bigint>>",
    )
    ranged_df = keyed_df.withColumn(
        "range", count_below(bounds, len(splitters), array("key", "tie", lit(0)))
    )
    return ranged_df.select(
        "row.*", "size", range_start["shard"].alias("shard"), slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``shard_by_bytes`` partitioned by shard, without another shuffle, and read it back."""
    return publish_table(
        sharded_df.sortWithinPartitions("shard", "slot"), path, ["shard"]
    )


def _find_splitters(
    keys_df: DataFrame, n_shards: int, n_ranges: int, tolerance: float
) -> tuple[list[_Splitter], list[_Splitter]]:
    """Return the shard splitters and the range splitters as two sorted lists."""
    totals = keys_df.agg(*_measures(), F.max("size").alias("largest")).first()
    if not totals.n_rows:
        return [], []
    targets = [
        (totals.n_bytes * index / n_parts, totals.n_bytes * rel_tolerance / n_parts)
        for n_parts, rel_tolerance in ((n_shards, tolerance), (n_ranges, 0.5))
        for index in range(1, n_parts)
    ]

    def has_converged(interval: _Interval, offset: float, max_error: float) -> bool:
        is_single_key = interval.open_bits <= 64
        return not interval.open_bits or interval.distance(offset) <= max(
            max_error, is_single_key * totals.largest / 2
        )

    intervals = dict.fromkeys(targets, _Interval.counted(totals))
    while pending := {
        target: interval
        for target, interval in intervals.items()
        if not has_converged(interval, *target)
    }:
        subintervals = _probe_intervals(keys_df, set(pending.values()))
        for target, interval in pending.items():
            position = bisect_left(
                subintervals[interval],
                target[0],
                key=lambda sub: sub.bytes_below + sub.n_bytes,
            )
            intervals[target] = subintervals[interval][position]
    splitters = [intervals[target].nearer_end(target[0]) for target in targets]
    return sorted(splitters[: n_shards - 1]), sorted(splitters[n_shards - 1 :])


def _probe_intervals(
    df: DataFrame, intervals: set[_Interval]
) -> dict[_Interval, list[_Interval]]:
    """Refine each interval into up to 256 equal-width buckets, so at most 256 rows are collected per interval."""
    bits = max(interval.open_bits for interval in intervals)
    bucket_bits = max(bits - _PROBE_BITS, 64 if bits > 64 else 0)
    interval_list = list(intervals)
    indexed_lows = [
        (index, *interval.low) for index, interval in enumerate(interval_list)
    ]
    lows = df.sparkSession.range(1).select(
        explode(nested_literal(indexed_lows, "array<array<bigint>>")).alias("low")
    )
    prefixes_df = lows.select(
        lows.low[0].alias("number"),
        _key_prefix(lows.low[1], lows.low[2], bits).alias("prefix"),
    )
    matched_df = df.withColumn("prefix", _key_prefix(df.key, df.tie, bits)).join(
        broadcast(prefixes_df), "prefix"
    )
    histogram = (
        matched_df.groupBy("number", _key_prefix(df.key, df.tie, bucket_bits))
        .agg(*_measures())
        .collect()
    )

    buckets_by_interval = defaultdict(list)
    for row in sorted(histogram, key=lambda row: row.low):
        buckets_by_interval[interval_list[row.number]].append(row)
    return {
        interval: _subdivide_interval(interval, buckets)
        for interval, buckets in buckets_by_interval.items()
    }


def _subdivide_interval(interval: _Interval, buckets: Sequence[Row]) -> list[_Interval]:
    bytes_below = accumulate(
        (row.n_bytes for row in buckets), initial=interval.bytes_below
    )
    rows_below = accumulate(
        (row.n_rows for row in buckets), initial=interval.rows_below
    )
    return list(map(_Interval.counted, buckets, bytes_below, rows_below))


def _measures() -> list[Column]:
    return [
        array(F.min("key"), F.min("tie")).alias("low"),
        array(F.max("key"), F.max("tie")).alias("high"),
        F.sum("size").alias("n_bytes"),
        count("*").alias("n_rows"),
    ]


def _key_prefix(key: Column, tiebreaker: Column, bits: int) -> Column:
    """Return ``(key, tiebreaker)`` with its lowest ``bits`` bits dropped."""
    halves = ((key, max(bits - 64, 0)), (tiebreaker, bits))
    return array(
        *(
            shiftright(half, shift) if shift < 64 else lit(0).cast("bigint")
            for half, shift in halves
        )
    )
