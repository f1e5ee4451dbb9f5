"""Excel workbook source. Files are distributed across tasks, and large files are split into chunks for parallel parsing."""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    get,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fieldpost.operators.skew import broadcast_if_small, get_shuffle_partitions
from fieldpost.schema import DATE, Field
from fieldpost.sinks.task_files import can_open, open_file
from fieldpost.sources.extracts import FILE_RECORD_NO, ParsedExtracts, build_records
from fieldpost.sources.files import (
    Batches,
    get_large_file_bytes,
    scan_files_including_empty,
    split_by_size,
)
from fieldpost.sources.xlsx import (
    CORRUPT_FILE_ERRORS,
    FirstSheetReader,
    split_workbook,
    has_valid_checksums,
)
from fieldpost.storage import materialize

_BATCH_ROWS = 5_000
_TYPICAL_COMPRESSION_RATIO = 4
_FILE_FIELDS = {"file_id": pa.int64(), "file_name": pa.string()}
_CHUNK_SCHEMA = pa.schema({**_FILE_FIELDS, "piece": pa.int32(), "content": pa.binary()})
_SHEET_ROW_SCHEMA = pa.schema(
    {
        **_FILE_FIELDS,
        "record_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "fault": pa.string(),
    }
)

# Kept low because each task decompresses the sheet from the start to reach its split. A full sheet has 131,072 rows per split.
_MAX_SPLITS = 8


def scan_workbooks(
    spark: SparkSession, folder: str, fields: Sequence[Field], required: Sequence[Field]
) -> ParsedExtracts:
    """Read the first sheet of every workbook in a directory. A line's ``record_no`` is its sheet row number."""
    return ParsedExtracts.store(
        parse_workbook_records(
            scan_files_including_empty(spark, folder, "xlsx"), fields, required
        ),
        fields,
    )


def parse_workbook_records(
    files: DataFrame, fields: Sequence[Field], required: Sequence[Field]
) -> DataFrame:
    """Parse workbooks, given as ``file_id``, ``file_name`` and ``content`` columns, into a record table."""
    raw_values = [get("cells", index) for index in range(len(fields))]
    return build_records(
        read_sheet_cells(files, fields, required), fields, required, raw_values
    )


def read_sheet_cells(
    files: DataFrame, fields: Sequence[Field], required: Sequence[Field] = ()
) -> DataFrame:
    """Return each sheet row's ``cells`` as strings, in the order of ``fields``.

    Every file also produces one row with ``record_no`` 0, holding its full header or, if it is
    unreadable, the error in ``fault``. A file that is missing a required header produces only that row.
    Corruption anywhere in a file rejects the whole file, regardless of its size.
    If tasks can open the files by ``path``, only the path is shuffled and ``content`` is never loaded.
    """
    spark = files.sparkSession
    parse_batches = partial(
        _parse_workbook_batches,
        fields=tuple(fields),
        required={field.header for field in required},
    )
    chunk_files = partial(
        _cut, piece_bytes=_TYPICAL_COMPRESSION_RATIO * get_large_file_bytes(spark)
    )
    n_partitions = get_shuffle_partitions(spark)
    row_schema = from_arrow_schema(_SHEET_ROW_SCHEMA)

    def parse_chunks(chunks: DataFrame) -> DataFrame:
        # Parsing a workbook costs far more than shuffling it, so repartition to balance the load.
        return chunks.repartition(n_partitions, "file_id", "piece").mapInArrow(
            parse_batches, row_schema
        )

    small_files, large_files = split_by_size(files)
    source_column = "path" if _can_tasks_open(files) else "content"
    rows = parse_chunks(
        small_files.select(*_FILE_FIELDS, lit(0).alias("piece"), source_column)
    )
    if large_files is None:
        return rows
    if source_column == "path":
        large_file_rows = (
            _plan_file_splits(large_files)
            .repartition(n_partitions)
            .mapInArrow(lambda splits: parse_batches(chunk_files(splits)), row_schema)
        )
    else:
        large_file_rows = parse_chunks(
            large_files.select(*_FILE_FIELDS, "content").mapInArrow(
                chunk_files, from_arrow_schema(_CHUNK_SCHEMA)
            )
        )
    return rows.unionByName(
        _reject_files_with_corrupt_chunks(materialize(large_file_rows))
    )


def read_workbook_header(content: Column) -> Column:
    """Return the header of a workbook's first sheet, or null if it is unreadable. File content is not shuffled."""

    def parse_header(workbook: pa.Scalar) -> list[str] | None:
        try:
            return list(FirstSheetReader(workbook.as_py()).header().values())
        except CORRUPT_FILE_ERRORS:
            return None

    @arrow_udf("array<string>")
    def parse_header_udf(workbooks: pa.Array) -> pa.Array:
        return pa.array(map(parse_header, workbooks), pa.list_(pa.string()))

    return parse_header_udf(content)


def _can_tasks_open(files: DataFrame) -> bool:
    first_file = files.select("path").first() if "path" in files.columns else None
    return first_file is not None and can_open(first_file["path"])


def _plan_file_splits(large_files: DataFrame) -> DataFrame:
    """Return one row per file split (``share``), each to be read by one task. Corrupt files are not split."""

    def is_valid_file(path: str) -> bool:
        with open_file(path) as stream:
            return has_valid_checksums(stream)

    @arrow_udf("boolean")
    def is_valid_file_udf(paths: pa.Array) -> pa.Array:
        return pa.array(map(is_valid_file, paths.to_pylist()), pa.bool_())

    n_splits = least(
        ceil(col("length") / get_large_file_bytes(large_files.sparkSession)),
        lit(_MAX_SPLITS),
    )
    split_counts = large_files.select(
        *_FILE_FIELDS,
        "path",
        when(is_valid_file_udf("path"), n_splits).otherwise(1).alias("n_shares"),
    )
    return split_counts.withColumn(
        "share", explode(sequence(lit(0), col("n_shares") - 1))
    )


def _reject_files_with_corrupt_chunks(rows: DataFrame) -> DataFrame:
    """Replace all rows of each file that has a corrupt chunk with a single error record."""
    corrupt_files = (
        rows.where(col("fault").isNotNull())
        .groupBy(*_FILE_FIELDS)
        .agg(F.min("fault").alias("fault"))
    )
    valid_rows = rows.join(
        broadcast_if_small(corrupt_files.select(*_FILE_FIELDS)),
        list(_FILE_FIELDS),
        "left_anti",
    )
    return valid_rows.unionByName(
        corrupt_files.withColumn("record_no", lit(FILE_RECORD_NO)),
        allowMissingColumns=True,
    )


def _iter_file_rows(batches: Batches) -> Iterator[dict]:
    """Iterate over rows as dicts, copying one at a time because each can hold an entire file."""
    return (
        row
        for batch in batches
        for index in range(len(batch))
        for row in batch.slice(index, 1).to_pylist()
    )


def _open_binary_stream(file: dict) -> BinaryIO:
    return open_file(file["path"]) if "path" in file else io.BytesIO(file["content"])


def _cut(batches: Batches, piece_bytes: int) -> Batches:
    for file in _iter_file_rows(batches):
        with _open_binary_stream(file) as stream:
            for chunk_index, content in split_workbook(
                stream, piece_bytes, file.get("share", 0), file.get("n_shares", 1)
            ):
                yield pa.RecordBatch.from_pylist(
                    [{**file, "piece": chunk_index, "content": content}], _CHUNK_SCHEMA
                )


def _parse_workbook_batches(
    batches: Batches, fields: Sequence[Field], required: set[str]
) -> Batches:
    for chunk in _iter_file_rows(batches):
        with _open_binary_stream(chunk) as stream:
            file_key, content = [chunk[name] for name in _FILE_FIELDS], stream.read()
        # Buffer all rows before yielding, so that a corrupt file produces no partial output.
        try:
            rows = islice(
                _iter_sheet_rows(content, fields, required),
                1 if chunk["piece"] else 0,
                None,
            )
            record_batches = [
                _to_record_batch(file_key, batch_rows)
                for batch_rows in batched(rows, _BATCH_ROWS)
            ]
        except CORRUPT_FILE_ERRORS as error:
            record_batches = [
                _to_record_batch(
                    file_key,
                    [(FILE_RECORD_NO, None)],
                    f"{type(error).__name__}: {error}",
                )
            ]
        yield from record_batches


def _iter_sheet_rows(
    content: bytes, fields: Sequence[Field], required: set[str]
) -> Iterator[tuple[int, list]]:
    sheet = FirstSheetReader(content)
    header = sheet.header()
    yield FILE_RECORD_NO, list(header.values())
    column_by_header = {text: column for column, text in reversed(header.items())}
    if required <= column_by_header.keys():
        columns = [column_by_header.get(field.header) for field in fields]
        date_columns = {
            column for column, field in zip(columns, fields) if field.kind == DATE
        }
        for row_number, cells in sheet.data_rows(date_columns):
            yield row_number, list(map(cells.get, columns))


def _to_record_batch(
    file_key: Sequence, rows: Sequence[tuple], error: str | None = None
) -> pa.RecordBatch:
    file_ids, file_names, errors = ([value] * len(rows) for value in (*file_key, error))
    row_numbers, cells = zip(*rows)
    return pa.record_batch(
        [file_ids, file_names, row_numbers, cells, errors], schema=_SHEET_ROW_SCHEMA
    )
