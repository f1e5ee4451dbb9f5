"""Hot key detection and skew-aware joins for groups that are too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fieldpost.storage import materialize

MAX_GROUP_ROWS_SETTING = "spark.fieldpost.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

# Hot groups are embedded in the plan as a literal list of key hashes, capped at this many of the largest groups.
# Beyond the cap, ordering operators treat every group as hot, and joins leave the smaller ones to AQE.
MAX_LISTED_GROUPS = 10_000

MAX_BROADCAST_BYTES = 64 << 20
_OVERHEAD_PER_VALUE = 16
_FILTER_WORD_BITS = 21


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is considered hot."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for stages too expensive per byte to be coalesced by size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class HotGroups:
    """The groups of ``df`` with more than ``max_rows`` rows, detected by a single count over the key columns.

    Operators use this only to choose between two exact strategies that give the same result. It can be
    computed from a cheap scan and then applied to any table derived from that scan. For pre-aggregated
    input, ``df`` has one row per group and ``size`` names the count column.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        max_rows: int | None = None,
        size: str | None = None,
    ):
        self.keys = list(keys)
        self._max_rows = max_rows or get_max_group_rows(df.sparkSession)
        self._tasks = get_shuffle_partitions(df.sparkSession)
        self._hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
        sizes = (
            df.select(self._hash, col(size).alias("count"))
            if size
            else df.groupBy(self._hash).count()
        )
        hot_sizes = sizes.filter(col("count") > self._max_rows).orderBy(desc("count"))
        self._sizes = dict(hot_sizes.take(MAX_LISTED_GROUPS))

    def __bool__(self) -> bool:
        return bool(self._sizes)

    @property
    def largest(self) -> int:
        """The number of rows in the largest hot group, or 0 if there are none."""
        return max(self._sizes.values(), default=0)

    def tasks(self, rows_per_task: int) -> int:
        """Return the task count for the hot rows at ``rows_per_task``, at least the shuffle partition count."""
        return max(self._tasks, math.ceil(sum(self._sizes.values()) / rows_per_task))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into regular and hot rows. If ``MAX_LISTED_GROUPS`` is reached, all rows count as hot."""
        is_hot = (
            self._is_listed() if len(self._sizes) < MAX_LISTED_GROUPS else lit(True)
        )
        return df.filter(~is_hot), df.filter(is_hot)

    def ways(self) -> Column:
        """Return the number of salt values for a row's group: 1 if regular, scaled by group size if hot."""
        salt_counts = [
            4 * min(math.ceil(size / self._max_rows), self._tasks)
            for size in self._sizes.values()
        ]
        salt_count_by_hash = map_from_arrays(
            lit(list(self._sizes)).cast("array<bigint>"), lit(salt_counts)
        )
        return when(self._is_listed(), salt_count_by_hash[self._hash]).otherwise(1)

    def _is_listed(self) -> Column:
        return self._hash.isin(*self._sizes)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    hot: HotGroups,
    spread_by: Sequence[str],
    how: str = "left",
    on: Sequence[str] | None = None,
) -> DataFrame:
    """Join on ``hot.keys``, or a superset given in ``on``, salting hot keys to spread them across tasks.

    The salt is a hash of ``spread_by`` and the input partition ID, which also spreads identical rows.
    A retried task assigns every row the same salt again. Only the lookup rows for hot keys are
    replicated.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join keeps or drops facts; it cannot be {how!r}")
    on = list(on or hot.keys)
    if not hot:
        return facts.join(lookup, on, how)
    n_salts = hot.ways()
    salted = facts.withColumn(
        "_salt", pmod(F.hash(*spread_by, spark_partition_id()), n_salts)
    )
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within ``MAX_BROADCAST_BYTES``. Otherwise a join shuffles it.

    Estimating the size evaluates the table, so it should be materialized or cheap to compute.
    """
    return broadcast(lookup) if _is_broadcastable(lookup) else lookup


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Broadcast join a materialized lookup table if it is small; otherwise detect hot keys and use a salted join.

    If given, ``fact_keys`` is scanned for hot keys instead of ``facts``. It should have the same key
    frequencies and be cheaper to read.
    """
    if _is_broadcastable(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    return salted_join(
        facts,
        lookup,
        HotGroups(facts if fact_keys is None else fact_keys, on),
        spread_by,
        how,
    )


def sparse_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left join like ``lookup_join``, optimized for wide, materialized facts that mostly have no match.

    If the lookup is too large to broadcast, the facts are scanned twice against a Bloom filter: once for
    candidate matches and once for the remaining rows, which are not shuffled.
    """
    if _is_broadcastable(lookup):
        return facts.join(broadcast(lookup), list(on), "left")
    bloom_filter, might_match = _build_bloom_filter(facts, lookup.select(*on))
    candidates, unmatched = (
        facts.join(bloom_filter, might_match, how) for how in ("left_semi", "left_anti")
    )
    joined = salted_join(candidates, lookup, HotGroups(candidates, on), spread_by)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def bloom_filter_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match ``keys``, plus some false positives, without shuffling ``df``.

    The Bloom filter has at most 2 ** 21 words, so the broadcast size is bounded regardless of the number
    of keys. The false positive rate rises beyond some tens of millions of keys.
    """
    return df.join(*_build_bloom_filter(df, keys), "left_semi")


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows ``bloom_filter_rows`` keeps and definite non-matches, building the filter once."""
    bloom_filter, might_match = _materialize_bloom_filter(df, keys)
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )


def flag_bloom_matches(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add the boolean column ``name``: true if ``bloom_filter_rows`` keeps the row and none of its keys is null."""
    bloom_filter, might_match = _materialize_bloom_filter(df, keys)
    is_candidate = reduce(
        and_, (isnotnull(column) for column in ["_word", *keys.columns])
    )
    return (
        df.join(bloom_filter, might_match, "left")
        .withColumn(name, is_candidate)
        .drop(*bloom_filter.columns)
    )


def _materialize_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, Column]:
    bloom_filter, might_match = _build_bloom_filter(df, keys)
    return broadcast(materialize(bloom_filter)), might_match


def _build_bloom_filter(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return the Bloom filter as a table of 64-bit words, and the join condition that tests ``df`` rows against it."""
    key_hash = xxhash64(
        *(col(name).cast(df.schema[name].dataType) for name in keys.columns)
    )
    word_index = shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    mask = first.bitwiseOR(second).bitwiseOR(third)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_match = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask)
    return broadcast(bloom_filter), might_match


def _is_broadcastable(lookup: DataFrame) -> bool:
    row_bytes = octet_length(struct("*").cast("string")) + _OVERHEAD_PER_VALUE * len(
        lookup.columns
    )
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
