"""Helpers for building small test inputs and comparing results."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldpost.operators.skew import MAX_GROUP_ROWS_SETTING
from fieldpost.schema import INTEGER, REQUEST_FIELDS
from fieldpost.sources.files import LARGE_FILE_SETTING
from fieldpost.streaming.job import FEED_SCHEMA

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_LINE_SCHEMA = ", ".join(
    f"{field.name} {'bigint' if field.kind == INTEGER else 'string'}"
    for field in REQUEST_FIELDS
)

SCHEMAS = {
    "request_lines": f"row_id bigint, {_LINE_SCHEMA}",
    "status_updates": FEED_SCHEMA,
    "staff_roster": (
        "roster_id bigint, emp_code bigint, valid_from date, emp_role string, email string, manager_code bigint"
    ),
    "send_log": (
        "attempt_id bigint, report string, as_of date, emp_code bigint, to_addr string, attempted_at timestamp_ntz, "
        "outcome string"
    ),
    "pilot_list": "entry_id bigint, list_name string, emp_code bigint, division_code bigint",
    "division_directory": "row_id bigint, division_code bigint, directory_name string, email string",
    "cc_rules": "affiliate string, cc string",
    "report_templates": "report string, title string, sender string, bcc string, html_head string, html_tail string",
    "request_csv_files": "file_id bigint, file_name string, content string",
    "request_workbooks": "file_id bigint, file_name string, content binary",
    "directory_workbooks": "file_id bigint, file_name string, content binary",
}

# Make small tables exercise the large-scale code paths: skew handling, file splitting, shuffle joins
# and multiple tasks and batches per stage. The non-UTC time zone must not affect any result.
CLUSTER_LIKE_CONF = {
    MAX_GROUP_ROWS_SETTING: "8",
    LARGE_FILE_SETTING: "5000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

TEMPLATES = [
    {
        "report": report,
        "title": "Status on",
        "sender": "desk@example.com",
        "html_head": "<h>",
        "html_tail": "</h>",
    }
    for report in ("rep", "area", "division")
]


def get_sample_tables_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows],
        pa.schema(fields),
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def with_row_ids(rows):
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows, 1)]


def make_lines_df(spark, *rows):
    """Build a DataFrame of request lines with row IDs in the given order. Omitted columns are null."""
    return make_df(spark, SCHEMAS["request_lines"], with_row_ids(rows))


def write_tables(folder, **rows_by_table):
    """Write all input tables as Parquet. Omitted tables are empty, except templates, which default to ``TEMPLATES``."""
    folder = Path(folder)
    folder.mkdir(parents=True, exist_ok=True)
    rows_by_table.setdefault("report_templates", TEMPLATES)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_table_rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def query_duckdb(tables_dir, sql):
    """Run SQL in DuckDB over a directory of Parquet tables."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def sort_rows(rows):
    """Sort tuples with nulls first, ignoring float values because they may differ by rounding error."""
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ],
    )


def collect_sorted_rows(df, *columns):
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_matches_sql(df, tables_dir, sql):
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result of ``sql``."""
    actual = df.toArrow()
    expected = query_duckdb(tables_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _arrow_to_sorted_rows(actual), _arrow_to_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def capture_stages(spark, action):
    """Run ``action`` and return the stages it executed, read from Spark's in-memory status store."""
    context = spark.sparkContext._jsc.sc()
    first_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_id, context.dagScheduler().nextStageId()),
    )
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_shuffled_rows(spark, action):
    return sum(stage.shuffleWriteRecords() for stage in capture_stages(spark, action))


def _arrow_to_sorted_rows(table):
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def _values_match(got, wanted):
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return math.isclose(got, wanted, rel_tol=1e-9) if both_floats else got == wanted
