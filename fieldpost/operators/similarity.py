"""Similarity self-join that finds strings within edit distance 2 in each group, without comparing all pairs.

Strings are compared only within small buckets, initially keyed by group and length. Oversized buckets
are split using the pigeonhole filter of Li et al., "Pass-Join", 2011: if a string is divided into four
segments, two edits leave at least two of them intact, and these appear in the other string shifted by
at most two positions. The new buckets are therefore keyed by two intact segments. A bucket that is still
oversized, because its strings have much in common, is split again on the unmatched segments. Any prefix
or suffix common to a whole bucket is stripped before a split, as it does not affect edit distance.
The filter produces no false negatives.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    concat,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    reverse,
    sequence,
    split,
    struct,
    substr,
    substring,
    when,
    xxhash64,
    zip_with,
)

from fieldpost.operators.skew import (
    HotGroups,
    broadcast_if_small,
    get_shuffle_partitions,
)
from fieldpost.storage import materialize

MAX_EDITS = 2
_NUM_SEGMENTS = 4
_TILING_THRESHOLD = 2_000


def find_similar_pairs(
    df: DataFrame, group: str, item: str, text: str, max_bucket_size: int = 40
) -> DataFrame:
    """Return pairs within ``MAX_EDITS`` edits as ``(group, a, b, distance)``, with the smaller item in ``a``.

    ``df`` has one row per ``group`` and ``item``. A bucket is split when each of its strings would be
    compared with more than ``max_bucket_size`` distinct others.
    """
    # To find each pair once, the shorter string is the indexed side and the other probes with its extra length.
    roles = [(True, 0), *((False, extra) for extra in range(MAX_EDITS + 1))]
    entries = (
        df.select(
            group,
            col(item).alias("item"),
            col(text).alias("text"),
            col(text).alias("rest"),
        )
        .select("*", inline(_table(roles, "indexed boolean, extra int")))
        .filter(length("rest") >= col("extra"))
        .withColumn("bucket", xxhash64(group, length("rest") - col("extra")))
    )
    matches = []
    while True:
        entries = materialize(entries)
        oversized = materialize(_find_oversized_buckets(entries, max_bucket_size))
        if oversized.isEmpty():
            return reduce(
                DataFrame.unionByName, matches, _meet(entries, group)
            ).distinct()
        oversized = broadcast_if_small(oversized)
        matches.append(_meet(entries.join(oversized, "bucket", "left_anti"), group))
        remaining = _strip_common_affixes(
            entries.join(oversized, "bucket", "left_semi")
        )
        # Splitting multiplies the row count, so repartition across all tasks first, even if the input is small.
        repartitioned = remaining.repartition(
            get_shuffle_partitions(df.sparkSession), "item", "bucket"
        )
        entries = _cut(repartitioned.distinct(), group)


def _segment_edit_patterns() -> list[tuple[int, int, int]]:
    """List every pair of edited segments with each possible shift of the intact substring between them."""
    return [
        (first, second, shift)
        for first, second in combinations(range(_NUM_SEGMENTS), MAX_EDITS)
        for shift in (range(-1, MAX_EDITS + 1) if second > first + 1 else [0])
    ]


def _cut(entries: DataFrame, group: str) -> DataFrame:
    """Rebucket each entry once per edit pattern, keyed by the intact segments; the edited ones become ``rest``."""
    rest = col("rest")
    extra = col("extra")
    shift = col("shift")
    is_feasible = when(col("indexed"), shift == 0).otherwise(
        F.abs(shift) + F.abs(extra - shift) <= MAX_EDITS
    )
    expanded = (
        entries.withColumn("size", length(rest) - extra)
        .select(
            "*",
            inline(
                _table(_segment_edit_patterns(), "first int, second int, shift int")
            ),
        )
        .filter(is_feasible)
    )

    def segment_start(segment: Column) -> Column:
        return (segment * col("size") / _NUM_SEGMENTS).cast("int")

    def slice_rest(start: Column, end: Column) -> Column:
        return substring(rest, start + 1, end - start)

    first, second = col("first"), col("second")
    prefix_end = segment_start(first)
    middle_start = segment_start(first + 1) + shift
    middle_end = segment_start(second) + shift
    suffix_start = segment_start(second + 1) + extra
    intact = [
        slice_rest(lit(0), prefix_end),
        slice_rest(middle_start, middle_end),
        substr(rest, suffix_start + 1),
    ]
    return expanded.filter(
        (prefix_end <= middle_start) & (middle_end <= suffix_start)
    ).select(
        group,
        "item",
        "text",
        xxhash64("bucket", "size", first, second, *intact).alias("bucket"),
        concat(
            slice_rest(prefix_end, middle_start), slice_rest(middle_end, suffix_start)
        ).alias("rest"),
        "indexed",
        "extra",
    )


def _find_oversized_buckets(entries: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return the buckets that need splitting.

    Entries whose ``rest`` has at most two characters are not counted, as their strings are within two edits anyway.
    """
    splittable = entries.filter(col("indexed") & (length("rest") > MAX_EDITS))
    sizes = splittable.groupBy("bucket").agg(count_distinct("rest").alias("n_texts"))
    return sizes.filter(col("n_texts") > max_bucket_size).select("bucket")


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    rest = col("rest")
    reversed_rest = reverse("rest")
    prefix = _common_prefix_length(F.min(rest), F.max(rest))
    suffix = least(
        _common_prefix_length(F.min(reversed_rest), F.max(reversed_rest)),
        F.min(length(rest)) - prefix,
    )
    affix_lengths = materialize(
        entries.groupBy("bucket").agg(prefix.alias("head"), suffix.alias("tail"))
    )
    stripped = expr("substring(rest, head + 1, length(rest) - head - tail)")
    return (
        entries.join(broadcast_if_small(affix_lengths), "bucket")
        .withColumn("rest", stripped)
        .drop("head", "tail")
    )


def _common_prefix_length(first: Column, last: Column) -> Column:
    """Return the length of the prefix common to two strings, and thus to every string that sorts between them."""
    char_matches = zip_with(
        split(first, ""), split(last, ""), lambda x, y: x.eqNullSafe(y)
    )
    return least(
        array_position(array_append(char_matches, False), False) - 1, length(first)
    ).cast("int")


def _meet(entries: DataFrame, group: str) -> DataFrame:
    """Join each bucket's indexed and probe entries, keeping pairs whose full strings are within ``MAX_EDITS``.

    Splitting cannot separate identical strings, so hot buckets are salted into a grid of tiles spread over all tasks.
    """
    keys = ["bucket", group]
    indexed = entries.filter("indexed").select(*keys, "item", "text")
    probes = entries.filter(~col("indexed")).select(
        *keys, "extra", col("item").alias("probe"), col("text").alias("probe_text")
    )
    if hot := HotGroups(entries, ["bucket"], _TILING_THRESHOLD):
        keys, grid_size = [*keys, "across", "down"], hot.ways()
        all_salts = explode(sequence(lit(0), grid_size - 1))
        indexed = indexed.withColumn(
            "across", pmod(F.hash("item"), grid_size)
        ).withColumn("down", all_salts)
        probes = probes.withColumn("down", pmod(F.hash("probe"), grid_size)).withColumn(
            "across", all_salts
        )
        indexed, probes = (
            df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
            for df in (indexed, probes)
        )
    return (
        indexed.join(probes, keys)
        .filter((col("extra") > 0) | (col("item") < col("probe")))
        .withColumn("distance", levenshtein("text", "probe_text", MAX_EDITS))
        .filter(col("distance") >= 0)
        .select(
            group,
            least("item", "probe").alias("a"),
            greatest("item", "probe").alias("b"),
            "distance",
        )
    )


def _table(rows: list[tuple], schema: str) -> Column:
    structs = array(*(struct(*map(lit, row)) for row in rows))
    return structs.cast(f"array<struct<{schema}>>")
