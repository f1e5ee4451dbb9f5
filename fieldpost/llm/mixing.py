"""Mix data sources according to target weights and order the result by a curriculum.

Training time runs from 0 to 1, and each source has a schedule of weights over that range. The integral of
the schedule determines how many tokens the source contributes. The integral up to a given time is its
cumulative token demand, and a document's position is the time at which that demand reaches its midpoint.

Uses only built-in Spark functions, so no Python runs on executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
    when,
)

from fieldpost.functions.arrays import nested_literal
from fieldpost.llm.rows import RunningTotals, passthrough_struct, deterministic_random
from fieldpost.operators.ordering import number_groups
from fieldpost.operators.skew import lookup_join
from fieldpost.storage import materialize

_ADDED_COLUMNS = ("size", "source_size", "target", "copies", "epoch", "position")


def word_count(text: Column | str) -> Column:
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumns({"mix": lit(0), "unnamed": isnull("source")})
    )
    schedule_index = ((col("position") - 1) % len(schedules)).cast("int")
    weights = nested_literal(schedules, "array<array<double>>")[schedule_index]
    return number_groups(sources, ["mix"], ["unnamed", "source"]).select(
        "source", weights.alias("weights")
    )


def mix_by_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Build the training mix, with one row per sampled document and epoch, range-sorted by position.

    schedules: one row per ``source``, whose ``weights`` are two or more non-negative values at evenly spaced
        times, linearly interpolated. A source with no schedule is excluded; if it has several, the maximum is used.
    budget: the token budget, as a multiple of the corpus size. Each source is capped at ``max_epochs`` times
        its own size, and any shortfall is redistributed among the other sources by weight.
    size: a document's token count. Defaults to the word count of ``text``.
    keep_unused: also return unsampled documents, sorted last, with a null epoch and position.

    Adds these columns to ``docs``, replacing any with the same name: ``size``, ``source_size``, the source's
    token ``target``, the document's number of ``copies``, the row's zero-based ``epoch``, and ``position``
    between 0 and 1. Documents are sampled whole, in a pseudorandom order derived from ``doc_id`` and ``seed``,
    so a source deviates from its target by at most half a document.

    Null and empty texts have size 0 and are never sampled. A null ``source`` or ``doc_id`` is treated like any
    other value. Duplicate rows count as separate documents. Ties in position are broken by source. Empty input
    returns no rows.
    """
    token_count = coalesce(
        (word_count("text") if size is None else size).cast("bigint"), lit(0)
    )
    rows = docs.select(
        passthrough_struct(docs, _ADDED_COLUMNS),
        "doc_id",
        "source",
        token_count.alias("size"),
        deterministic_random("doc_id", lit(seed)),
    )
    running_totals = RunningTotals(rows, "source", col("size"))
    targets = _compute_source_targets(
        running_totals.totals("source_size"), schedules, budget, max_epochs
    )
    with_offsets = running_totals.amounts_before("before", ["doc_id", "size"]).select(
        "*", _null_safe_source_key()
    )
    with_targets = lookup_join(
        with_offsets,
        targets,
        ["key"],
        ["before"],
        "inner",
        docs.select(_null_safe_source_key()),
    )

    midpoint = col("before") + col("size") / 2
    n_epochs = ceil((col("target") - midpoint) / col("source_size"))
    with_copies = with_targets.withColumn(
        "copies", when(col("size") > 0, n_epochs).otherwise(0).cast("int")
    )
    epochs = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    with_epochs = with_copies.withColumn(
        "epoch", explode_outer(epochs) if keep_unused else explode(epochs)
    )
    quantile = (col("epoch") * col("source_size") + midpoint) / col("target")
    with_positions = with_epochs.withColumn(
        "position", when(col("copies") > 0, _schedule_inverse_cdf(quantile))
    )
    return with_positions.orderBy(
        asc_nulls_last("position"), "source", "before"
    ).select("row.*", *_ADDED_COLUMNS)


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("key")


def _compute_source_targets(
    source_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's schedule, the cumulative areas under it, and its target token count."""
    join_key = _null_safe_source_key()
    deduped_schedules = schedules.groupBy(join_key).agg(
        F.max(col("weights").cast("array<double>")).alias("weights")
    )
    with_areas = (
        source_sizes.select(join_key, "source_size")
        .join(deduped_schedules, "key", "left")
        .withColumn("areas", _areas())
    )
    mean_weight = coalesce(element_at("areas", -1) / (F.size("areas") - 1), lit(0.0))
    sources = materialize(
        with_areas.withColumns(
            {"weight": mean_weight, "cap": col("source_size") * max_epochs}
        )
    )
    target = least(
        col("weight") * _solve_tokens_per_weight(sources, budget), col("cap")
    )
    return sources.select(
        "key", "source_size", "weights", "areas", target.alias("target")
    )


def _solve_tokens_per_weight(sources: DataFrame, budget: float) -> float:
    """Increase the tokens per unit of weight until no more sources hit their cap. Only aggregates are collected."""
    tokens_per_weight = 0.0
    while True:
        is_capped = col("weight") * tokens_per_weight > col("cap")
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * budget
            - F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= tokens_per_weight
        ):
            return tokens_per_weight
        tokens_per_weight = remaining_budget / uncapped_weight


def _areas() -> Column:
    """Compute the cumulative area under a schedule at each point, using the trapezoidal rule with unit spacing."""
    weights = col("weights")

    def append_cumulative_area(acc: Column, step: Column) -> Column:
        return array_append(acc, acc[step] + (weights[step] + weights[step + 1]) / 2)

    return aggregate(
        sequence(lit(0), F.size(weights) - 2), array(lit(0.0)), append_cumulative_area
    )


def _schedule_inverse_cdf(quantile: Column) -> Column:
    """Return the time at which a schedule has consumed the fraction ``quantile`` of its tokens.

    The weight is linear within a step, so the area is quadratic. This form of the quadratic formula also
    handles a zero slope.
    """
    weights, areas = col("weights"), col("areas")
    target_area = quantile * element_at(areas, -1)
    step = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    remaining_area = target_area - areas[step]
    intercept = weights[step]
    slope = weights[step + 1] - weights[step]
    step_fraction = (
        2
        * remaining_area
        / (
            intercept
            + sqrt(
                greatest(intercept * intercept + 2 * slope * remaining_area, lit(0.0))
            )
        )
    )
    return (step + step_fraction) / (F.size(areas) - 1)
