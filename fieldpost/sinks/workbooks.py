"""Export one styled workbook per group.

A regular group is sorted and written by a single task. The rows of a hot (skewed) group are compressed into blocks
in parallel; a second stage streams each workbook's blocks to its file without loading them all into memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    concat_ws,
    explode,
    get,
    isnotnull,
    isnull,
    raise_error,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldpost.functions.mail import numbered_workbook_name
from fieldpost.functions.text import ColumnOrName, as_column
from fieldpost.operators.filters import filter_present
from fieldpost.operators.layout import numeric_columns
from fieldpost.operators.ordering import number_by_ranges, page_count, page_numbers
from fieldpost.operators.skew import HotGroups, get_max_group_rows
from fieldpost.schema import Field
from fieldpost.sinks.task_files import TaskFolder, open_writable_task_folder
from fieldpost.sinks.xlsx import FIRST_DATA_ROW, BlockMetadata, SheetWriter
from fieldpost.sources.extracts import FILE_RECORD_NO
from fieldpost.sources.files import Batches, scan_files
from fieldpost.sources.workbooks import read_sheet_cells
from fieldpost.storage import materialize

_BLOCK_METADATA_SCHEMA = "first_row bigint, n_rows bigint, longest array<int>, size bigint, checksum bigint, stored_size bigint"
_BLOCK_SCHEMA = f"first_row bigint, offset int, outline struct<{_BLOCK_METADATA_SCHEMA}>, chunk binary"
_WRITE_RESULT_SCHEMA = "file_name string, n_rows bigint"

# Arrow batches hold thousands of rows, so blocks are split into chunks of at most this size to bound memory use.
_CHUNK_BYTES = 1 << 10


def export_workbooks(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    columns: Mapping[str, ColumnOrName],
    order_by: str,
    folder: str,
    max_rows: int,
) -> DataFrame:
    """Write each group's rows to workbooks in ``folder`` and return each workbook's ``file_name`` and ``n_rows``.

    ``groups`` has one row per group to export: ``key``, ``file_name`` and ``n_rows``. Rows with other keys
    are skipped. A group with more than ``max_rows`` rows is split across multiple workbooks.
    ``columns`` maps each sheet header to its source column or expression.
    """
    writer = SheetWriter(list(columns), numeric_columns(df, columns))
    hot_groups = HotGroups(
        groups, [key], min(max_rows, get_max_group_rows(df.sparkSession)), size="n_rows"
    )
    cells = array(
        *(as_column(value).cast("string") for value in columns.values())
    ).alias("cells")
    regular_df, hot_df = hot_groups.split(filter_present(df, key))
    regular_groups_df, hot_groups_df = hot_groups.split(filter_present(groups, key))
    # Pass each workbook's file name through the shuffle as an extra row that sorts before its data rows.
    sorted_df = (
        regular_df.unionByName(
            regular_groups_df.select(key, col("file_name").alias("_name")),
            allowMissingColumns=True,
        )
        .repartition(key)
        .sortWithinPartitions(key, isnull("_name"), order_by)
        .select(key, "_name", cells)
    )
    with open_writable_task_folder(df.sparkSession, folder) as target:
        results_df = sorted_df.mapInArrow(
            partial(_write_workbooks_from_rows, folder=target, writer=writer),
            _WRITE_RESULT_SCHEMA,
        )
        if hot_groups:
            parts_df = _build_hot_workbook_parts(
                hot_df, hot_groups_df, hot_groups, cells, order_by, max_rows, writer
            )
            write = partial(
                _write_workbooks_from_parts,
                book=[key, "book_no"],
                folder=target,
                writer=writer,
            )
            results_df = results_df.union(
                parts_df.mapInArrow(write, _WRITE_RESULT_SCHEMA)
            )
        return materialize(results_df)


def read_exported_workbooks(
    spark: SparkSession, folder: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read exported workbooks as ``file_name``, ``sheet_row`` and string columns. Corrupt files raise an error.

    ``columns`` maps each output column name to its sheet header.
    """
    cells_df = read_sheet_cells(
        scan_files(spark, folder, "xlsx"),
        [Field(name, header) for name, header in columns.items()],
    )
    corrupt_file_error = raise_error(concat_ws(": ", "file_name", "fault"))
    is_data = when(col("fault").isNull(), col("record_no") != FILE_RECORD_NO).otherwise(
        corrupt_file_error
    )
    values = [get("cells", index).alias(name) for index, name in enumerate(columns)]
    return cells_df.where(is_data).select(
        "file_name", col("record_no").cast("int").alias("sheet_row"), *values
    )


def _write_workbooks_from_rows(
    batches: Batches, folder: TaskFolder, writer: SheetWriter
) -> Batches:
    results = []
    for _, parts in groupby(_iter_group_blocks(batches, writer), key=itemgetter(0)):
        _, file_name, first_block = next(parts)
        if file_name:
            block_metadata, data = zip(first_block, *(block for _, _, block in parts))
            with folder.create(file_name) as stream:
                results.append(
                    {
                        "file_name": file_name,
                        "n_rows": writer.write(stream, block_metadata, data),
                    }
                )
    if results:
        yield pa.RecordBatch.from_pylist(results)


def _iter_group_blocks(
    batches: Batches, writer: SheetWriter
) -> Iterator[tuple[object, str | None, tuple[BlockMetadata, bytes]]]:
    """Yield ``(key, file_name, block)`` for each group in each batch. Only a group's first block has a file name."""
    last_key, next_row = None, FIRST_DATA_ROW
    for batch in batches:
        key, file_name, cells = batch.columns
        starts = _find_run_starts(pc.not_equal(key[1:], key[:-1]))
        is_data = file_name.is_null()
        keys, file_names = (
            key.take(starts).to_pylist(),
            file_name.take(starts).to_pylist(),
        )
        row_counts = np.add.reduceat(
            is_data.cast(pa.int64()).to_numpy(), starts
        ).tolist()
        runs = [
            (next_row if run_key == last_key else FIRST_DATA_ROW, n_rows)
            for run_key, n_rows in zip(keys, row_counts)
        ]
        last_key, next_row = keys[-1], sum(runs[-1])
        yield from zip(
            keys, file_names, writer.blocks(cells.filter(is_data).flatten(), runs)
        )


def _build_hot_workbook_parts(
    df: DataFrame,
    groups: DataFrame,
    hot_groups: HotGroups,
    cells: Column,
    order_by: str,
    max_rows: int,
    writer: SheetWriter,
) -> DataFrame:
    """Build each hot group's workbooks as ordered rows (file name, block metadata, chunks), never as single blobs."""
    workbook_keys = [*hot_groups.keys, "book_no"]
    position_columns = {
        "book_no": page_count("position", max_rows),
        "sheet_row": (col("position") - 1) % max_rows + FIRST_DATA_ROW,
    }
    numbered_df = (
        number_by_ranges(df, hot_groups.keys, [order_by])
        .withColumns(position_columns)
        .select(*workbook_keys, "sheet_row", cells)
    )
    schema = StructType(
        [*numbered_df.select(*workbook_keys).schema, *StructType.fromDDL(_BLOCK_SCHEMA)]
    )
    blocks_df = numbered_df.mapInArrow(
        partial(_render_blocks, writer=writer, schema=to_arrow_schema(schema)), schema
    )
    file_names_df = groups.select(
        *hot_groups.keys,
        "file_name",
        explode(page_numbers("n_rows", max_rows)).alias("book_no"),
    )
    file_names_df = file_names_df.withColumn(
        "file_name", numbered_workbook_name("file_name", "book_no")
    )
    return (
        blocks_df.unionByName(file_names_df, allowMissingColumns=True)
        .repartition(hot_groups.tasks(max_rows), *workbook_keys)
        .sortWithinPartitions(
            *workbook_keys, isnotnull("chunk"), asc_nulls_first("first_row"), "offset"
        )
        .select(*workbook_keys, "file_name", "outline", "chunk")
    )


def _render_blocks(batches: Batches, writer: SheetWriter, schema: pa.Schema) -> Batches:
    """Split each batch at workbook boundaries and row number gaps, and yield each block's metadata and chunks."""
    for batch in batches:
        key, book_no, sheet_row, cells = batch.columns
        is_new_workbook = pc.or_(
            pc.not_equal(key[1:], key[:-1]), pc.not_equal(book_no[1:], book_no[:-1])
        )
        starts = _find_run_starts(
            pc.or_(
                is_new_workbook,
                pc.not_equal(pc.subtract(sheet_row[1:], sheet_row[:-1]), 1),
            )
        )
        runs = [
            (sheet_row[start].as_py(), end - start)
            for start, end in pairwise([*starts, len(batch)])
        ]
        parts = []
        for start, (metadata, data) in zip(
            starts, writer.blocks(cells.flatten(), runs)
        ):
            block_key = key[start].as_py(), book_no[start].as_py(), metadata.first_row
            parts.append((*block_key, None, metadata, None))
            parts += [
                (*block_key, offset, None, data[offset : offset + _CHUNK_BYTES])
                for offset in range(0, len(data), _CHUNK_BYTES)
            ]
        yield pa.record_batch(list(zip(*parts)), schema=schema)


def _find_run_starts(differs_from_next: pa.Array) -> list[int]:
    return [0, *(pc.indices_nonzero(differs_from_next).to_numpy() + 1).tolist()]


def _write_workbooks_from_parts(
    batches: Batches, book: list[str], folder: TaskFolder, writer: SheetWriter
) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    results = []
    for _, parts in groupby(rows, key=itemgetter(*book)):
        if file_name := next(parts)["file_name"]:
            block_metadata, chunks = [], ()
            for part in parts:
                if part["chunk"]:
                    chunks = map(itemgetter("chunk"), chain([part], parts))
                    break
                block_metadata.append(BlockMetadata(**part["outline"]))
            with folder.create(file_name) as stream:
                results.append(
                    {
                        "file_name": file_name,
                        "n_rows": writer.write(stream, block_metadata, chunks),
                    }
                )
    if results:
        yield pa.RecordBatch.from_pylist(results)
