"""Group aggregations for report bursting: first rows, ordered row lists and rendered tables per recipient."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    lit,
    max_by,
    min_by,
    octet_length,
    row_number,
    sort_array,
    struct,
)

from fieldpost.functions.text import ColumnOrName, as_column, html_row
from fieldpost.guards import raise_on_violations
from fieldpost.operators.filters import filter_present
from fieldpost.operators.ordering import (
    RANGE_ROWS,
    sort_range_id,
    page_count,
    paginate_rows,
)
from fieldpost.operators.skew import (
    DEFAULT_MAX_GROUP_ROWS,
    HotGroups,
    broadcast_if_small,
    get_max_group_rows,
)
from fieldpost.storage import materialize

ADDRESS_SEPARATOR = "; "

# Spark rows are limited to 2 GiB. This leaves headroom for the text around a table and a message's other columns.
MAX_TEXT_BYTES = 2_000_000_000


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row's ``columns``, including nulls, and the group size ``n_rows`` for each non-null key."""
    first_values = [min_by(column, order_by).alias(column) for column in columns]
    return (
        filter_present(df, *keys)
        .groupBy(*keys)
        .agg(*first_values, count("*").alias("n_rows"))
    )


def last_row_per_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row's ``columns``, including nulls, for each key."""
    last_row = max_by(struct(*columns), struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("_last")).select(*keys, "_last.*")


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``position``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows per group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def concat_ordered(
    text: ColumnOrName, order_by: Sequence[str], separator: str = ""
) -> Column:
    """Build an aggregate that concatenates a small group's non-null strings in order, keeping duplicates.

    The result is an empty string if there are no non-null values.
    """
    ordered = sort_array(
        collect_list(struct(*order_by, as_column(text).alias("_text")))
    )
    return array_join(ordered["_text"], separator)


def build_recipient_list(
    directory: DataFrame, keys: Sequence[str], column: str, order_by: str
) -> DataFrame:
    """Concatenate each directory key's addresses into ``recipients`` and count them in ``n_recipients``."""
    return (
        filter_present(directory, *keys)
        .groupBy(*keys)
        .agg(
            concat_ordered(column, [order_by], ADDRESS_SEPARATOR).alias("recipients"),
            count(column).alias("n_recipients"),
        )
    )


def collect_group_rows(
    df: DataFrame,
    keys: Sequence[str],
    row: ColumnOrName,
    order_by: Sequence[str],
    max_rows: int | None = None,
) -> DataFrame:
    """Collect ``row`` into an ordered array ``rows`` for each non-null key, with its size in ``n_rows``.

    Groups are split only if ``max_rows`` is set, after every ``max_rows`` rows, into parts numbered by ``part_no``.
    """
    parts_df = _concat_per_group(
        df,
        _detect_hot_groups(df, keys, max_rows),
        {"rows": array(row)},
        flatten,
        order_by,
        max_rows,
    )
    return parts_df.select(*keys, "part_no", "n_rows", "rows")


def concat_group_texts(
    df: DataFrame,
    keys: Sequence[str],
    texts: Mapping[str, Column],
    order_by: Sequence[str],
    max_rows: int | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Concatenate each of ``texts`` in row order per non-null key, adding ``part_no``, ``n_parts`` and ``n_rows``.

    A group has one part unless it exceeds ``max_rows`` rows. The aggregates in ``also`` are computed over the whole
    group and repeated on every part. If an unsplit group's text would exceed Spark's string size limit, this fails
    fast and reports the offending keys.
    """
    hot_groups = _detect_hot_groups(df, keys, max_rows)
    if hot_groups and not max_rows:
        total_bytes = F.sum(octet_length(concat_ws("", *texts.values())))
        sizes_df = (
            hot_groups.split(filter_present(df, *keys))[1]
            .groupBy(*keys)
            .agg(total_bytes.alias("size"))
        )
        oversized_df = sizes_df.filter(col("size") > MAX_TEXT_BYTES).select(*keys)
        raise_on_violations(
            oversized_df,
            f"set message_rows, since one text would be over {MAX_TEXT_BYTES} bytes for {'/'.join(keys)}",
        )
    return _concat_per_group(
        df, hot_groups, texts, partial(concat_ws, ""), order_by, max_rows, also
    )


def render_html_rows(
    df: DataFrame,
    keys: Sequence[str],
    cells: Sequence[ColumnOrName],
    order_by: Sequence[str],
    max_rows: int | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Render each row as an escaped ``<tr>`` element and concatenate them into ``html`` with ``concat_group_texts``."""
    return concat_group_texts(
        df, keys, {"html": html_row(cells)}, order_by, max_rows, also
    )


def render_html_table(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, ColumnOrName],
    order_by: Sequence[str],
    max_rows: int | None = None,
) -> DataFrame:
    """Render a complete ``<table>`` into ``html`` for each key and part. ``columns`` maps headers to values."""
    header_row = html_row([lit(header) for header in columns], tag="th")
    table_html = concat(
        lit('<table border="1">'), header_row, col("html"), lit("</table>")
    )
    rendered_df = render_html_rows(df, keys, list(columns.values()), order_by, max_rows)
    return rendered_df.select(*keys, "part_no", "n_rows", table_html.alias("html"))


def _detect_hot_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int | None
) -> HotGroups:
    """Find the groups that are too large for a single task. Only the key columns are read."""
    limit = get_max_group_rows(df.sparkSession)
    return HotGroups(filter_present(df, *keys), keys, min(max_rows or limit, limit))


def _concat_per_group(
    df: DataFrame,
    hot_groups: HotGroups,
    values: Mapping[str, Column],
    concatenate: Callable[[Column], Column],
    order_by: Sequence[str],
    max_rows: int | None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Concatenate each of ``values`` in order per group. Hot groups are aggregated in parallel chunks, then merged."""
    keys, pieces = hot_groups.keys, col("_pieces")
    value_cols = (value.alias(name) for name, value in values.items())
    per_row_cols = {
        "_piece": struct(struct(*order_by).alias("_order"), *value_cols),
        "_size": lit(1),
    }
    merged = struct(
        pieces[0]["_order"].alias("_order"),
        *(concatenate(pieces[name]).alias(name) for name in values),
    )

    def merge_pieces(
        pieces_df: DataFrame, extra_keys: Sequence[str], also: Sequence[Column] = ()
    ) -> DataFrame:
        sorted_pieces = sort_array(collect_list("_piece")).alias("_pieces")
        grouped_df = pieces_df.groupBy(*keys, *extra_keys).agg(
            F.sum("_size").alias("_size"), sorted_pieces, *also
        )
        return grouped_df.withColumn("_piece", merged).drop("_pieces")

    # Partial aggregation does not shrink a collected list, so shuffle the raw rows and render them afterwards.
    regular_df, hot_df = hot_groups.split(filter_present(df, *keys))
    parts_df = merge_pieces(
        regular_df.repartition(*keys).withColumns(per_row_cols), [], also
    )
    parts_df = parts_df.withColumns({"part_no": lit(1), "n_parts": lit(1)})
    if hot_groups:
        paginated_df = paginate_rows(
            hot_df, hot_groups, order_by, max_rows or hot_groups.largest, "part_no"
        )
        ranged_df = paginated_df.withColumn(
            "_range", sort_range_id(hot_df, keys, order_by)
        )
        repartitioned_df = ranged_df.repartition(
            hot_groups.tasks(RANGE_ROWS), *keys, "_range"
        )
        chunks_df = merge_pieces(
            repartitioned_df.withColumns(per_row_cols), ["part_no", "_range"]
        )
        hot_parts_df = merge_pieces(
            chunks_df.repartition(
                hot_groups.tasks(DEFAULT_MAX_GROUP_ROWS), *keys, "part_no"
            ),
            ["part_no"],
        )
        n_parts = page_count(count("*"), max_rows or hot_groups.largest).alias(
            "n_parts"
        )
        group_aggs_df = materialize(hot_df.groupBy(*keys).agg(n_parts, *also))
        parts_df = parts_df.unionByName(
            hot_parts_df.join(broadcast_if_small(group_aggs_df), keys)
        )
    return parts_df.select("*", "_piece.*", col("_size").alias("n_rows")).drop(
        "_piece", "_order", "_size"
    )
