"""Read and write the outbox, a table of rendered messages for any mail tool to consume. No mail is sent here."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldpost.commits import staged_commit, finish_pending_commits
from fieldpost.concurrency import run_concurrently
from fieldpost.schema import require_columns

SEND, DRAFT, HOLD = "send", "draft", "hold"

# The primary key is the partition columns (``report``, ``as_of``) plus ``group_key`` and ``part_no``.
MESSAGE_COLUMNS = {
    "group_key": "string",
    "part_no": "int",
    "to_addr": "string",
    "cc_addr": "string",
    "bcc_addr": "string",
    "sender": "string",
    "subject": "string",
    "html_body": "string",
    "attachment_path": "string",
    "attachments": "array<string>",
    "n_rows": "bigint",
    "disposition": "string",
    "hold_reason": "string",
}
DISPLAY_COLUMNS = [
    "report",
    "as_of",
    *(name for name in MESSAGE_COLUMNS if name not in ("part_no", "attachments")),
]

_REQUIRED_COLUMNS = ("group_key", "to_addr", "n_rows", "disposition")
_COLUMN_DEFAULTS = {"part_no": 1, "attachments": []}
_FILE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in MESSAGE_COLUMNS.items())

# A few very long bodies can overflow Parquet's 2 GB buffers on write or read. To avoid this, keep row groups
# small, check their size after every row, and disable statistics and dictionary encoding for ``html_body``.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.column.statistics.enabled#html_body": "false",
    "parquet.enable.dictionary#html_body": "false",
}


def outbox_path(output_dir: str) -> str:
    """Return the path of the live outbox table under ``output_dir``."""
    return f"{output_dir}/outbox"


def run_partition_path(table_path: str, report: str, as_of: date) -> str:
    """Return a run's partition path in a table partitioned by report and run date."""
    if not report.isidentifier():
        raise ValueError(
            f"a report's name may hold only letters, digits and underscores, not {report!r}"
        )
    return f"{table_path}/report={report}/as_of={as_of.isoformat()}"


def write_outbox(
    messages: DataFrame,
    outbox_dir: str,
    report: str,
    as_of: date,
    attachment_writers: Mapping[str, Callable[[str], object]] | None = None,
) -> DataFrame:
    """Overwrite the partition for a report and run date, even if ``messages`` is empty, and read it back.

    ``attachment_writers`` maps each of the run's folders to a function that populates its staging folder. These
    are committed together with the messages. After a failure at any step, ``read_run`` and ``read_outbox`` see one
    complete run, and a tool that only lists the outbox never sees a message without its attachments.
    """
    spark = messages.sparkSession
    message_writer = (
        _conform_to_outbox_schema(messages)
        .write.mode("append")
        .options(**_PARQUET_OPTIONS)
    )
    writers = {
        run_partition_path(outbox_dir, report, as_of): message_writer.parquet,
        **(attachment_writers or {}),
    }
    with staged_commit(spark, outbox_dir, list(writers)) as staging_dirs:
        run_concurrently(spark, *map(partial, writers.values(), staging_dirs))
    return read_run(spark, outbox_dir, report, as_of)


def read_run(
    spark: SparkSession, outbox_dir: str, report: str, as_of: date
) -> DataFrame:
    """Read the messages for one report and run date."""
    finish_pending_commits(
        spark, outbox_dir, run_partition_path(outbox_dir, report, as_of)
    )
    messages = spark.read.schema(_FILE_SCHEMA).parquet(
        run_partition_path(outbox_dir, report, as_of)
    )
    return messages.select(lit(report).alias("report"), lit(as_of).alias("as_of"), "*")


def read_outbox(spark: SparkSession, outbox_dir: str) -> DataFrame:
    """Read the messages for all runs. Filtering on ``report`` or ``as_of`` enables partition pruning."""
    finish_pending_commits(spark, outbox_dir)
    messages = spark.read.schema(f"{_FILE_SCHEMA}, report string, as_of date").parquet(
        outbox_dir
    )
    return messages.select("report", "as_of", *MESSAGE_COLUMNS)


def _conform_to_outbox_schema(messages: DataFrame) -> DataFrame:
    require_columns(messages, _REQUIRED_COLUMNS, "the table of messages")
    defaults = {
        name: lit(_COLUMN_DEFAULTS.get(name))
        for name in MESSAGE_COLUMNS
        if name not in messages.columns
    }
    return messages.withColumns(defaults).select(
        *(col(name).cast(dtype) for name, dtype in MESSAGE_COLUMNS.items())
    )
