"""Export outbox messages as standard ``.eml`` files for mail tools that use a pickup folder."""

from __future__ import annotations

import base64
import io
import posixpath
from collections.abc import Iterator
from email import policy
from email.parser import HeaderParser
from functools import partial
from itertools import batched, takewhile
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_format,
    explode,
    lit,
    translate,
    trim,
    url_encode,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fieldpost.functions.mail import parse_address_list
from fieldpost.operators.skew import get_shuffle_partitions
from fieldpost.sinks.outbox import DRAFT
from fieldpost.sinks.task_files import (
    TaskFolder,
    get_readable_task_folder,
    open_writable_task_folder,
)
from fieldpost.sinks.xlsx import WORKBOOK_MEDIA_TYPE, count_data_rows
from fieldpost.sources.files import Batches, scan_files
from fieldpost.storage import atomic_publish

_RECIPIENT_HEADERS = {"to_addr": "To", "cc_addr": "Cc", "bcc_addr": "Bcc"}

# These preserve the raw address list when it differs from the standard header. Bcc is deliberately excluded.
_RAW_RECIPIENT_HEADERS = {"to_addr": "X-Listed-To", "cc_addr": "X-Listed-Cc"}

# Every part is base64-encoded and base64 has no underscore, so this boundary cannot occur inside a part.
_MIME_BOUNDARY = "=_next_part"

# A multiple of 57, the number of input bytes per base64 line.
_CHUNK_BYTES = 57 * 16_384

# This many characters always fit in one RFC 2047 encoded word, whatever their UTF-8 length.
_CHARS_PER_ENCODED_WORD = 10

_DECODED_MAIL_SCHEMA = pa.schema(
    [
        *(
            (name, pa.string())
            for name in ("file_name", "group_key", "sender", *_RAW_RECIPIENT_HEADERS)
        ),
        *(
            (name, pa.string())
            for name in ("to_addrs", "cc_addrs", "bcc_addrs", "subject", "html_body")
        ),
        ("is_draft", pa.bool_()),
        ("n_attachments", pa.int64()),
        ("n_attached_rows", pa.int64()),
    ]
)


def write_mail_files(messages: DataFrame, output_dir: str, folder: str) -> int:
    """Overwrite ``folder`` with one ``.eml`` file per outbox message and return the file count.

    Attachment paths are relative to ``output_dir``. Attachments are streamed directly into the mail file and are
    never shuffled. Drafts and messages without a recipient are marked as unsent, so that a mail client opens them
    for editing.
    """
    spark = messages.sparkSession
    file_stem = concat_ws("-", "report", url_encode("group_key"), "part_no")
    prepared_df = messages.select(
        concat(file_stem, lit(".eml")).alias("file_name"),
        *(
            trim(_sanitise_header_value(column)).alias(column)
            for column in ("group_key", "sender", *_RAW_RECIPIENT_HEADERS)
        ),
        *(
            parse_address_list(column).alias(header)
            for column, header in _RECIPIENT_HEADERS.items()
        ),
        date_format("as_of", "EEE, dd MMM yyyy '00:00:00 -0000'").alias("date"),
        (col("disposition") == DRAFT).alias("is_draft"),
        _sanitise_header_value("subject").alias("subject"),
        col("html_body").cast("binary"),
        "attachments",
    )
    with atomic_publish(spark, folder) as staging_dir, open_writable_task_folder(
        spark, staging_dir
    ) as target:
        write = partial(
            _write_files,
            source=get_readable_task_folder(spark, output_dir),
            target=target,
        )
        return (
            prepared_df.repartition(get_shuffle_partitions(spark), "file_name")
            .mapInArrow(write, "file_name string")
            .count()
        )


def find_missing_attachments(messages: DataFrame, output_dir: str) -> DataFrame:
    """Return the ``path`` of each message attachment that is missing from ``output_dir``."""
    source = get_readable_task_folder(messages.sparkSession, output_dir)

    def filter_missing(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(
                pa.array(source.lacks(batch["path"].to_pylist()), pa.bool_())
            )

    return messages.select(explode("attachments").alias("path")).mapInArrow(
        filter_missing, "path string"
    )


def read_mail_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the mail files in ``folder``, counting the attached workbooks and their data rows.

    ``to_addrs``, ``cc_addrs`` and ``bcc_addrs`` are the comma-separated addresses found by the standard parser.
    ``to_addr`` and ``cc_addr`` are the raw address lists. Each task loads one attachment into memory at a time.
    """
    file_names_df = (
        scan_files(spark, folder, "eml")
        .select("file_name")
        .coalesce(get_shuffle_partitions(spark))
    )
    decode = partial(_decode_files, source=get_readable_task_folder(spark, folder))
    return file_names_df.mapInArrow(decode, from_arrow_schema(_DECODED_MAIL_SCHEMA))


def _sanitise_header_value(column: str) -> Column:
    """Strip line breaks to prevent header injection."""
    return translate(column, "\r\n", "")


def _write_files(batches: Batches, source: TaskFolder, target: TaskFolder) -> Batches:
    for batch in batches:
        for message in batch.to_pylist():
            with target.create(message["file_name"]) as stream:
                _write_message(stream, message, source)
        yield batch.select(["file_name"])


def _write_message(stream: BinaryIO, message: dict, source: TaskFolder) -> None:
    _write_lines(
        stream,
        *(
            f"{name}: {value}"
            for name, value in _headers(message).items()
            if value is not None
        ),
        "",
    )
    _write_mime_part(
        stream,
        io.BytesIO(message["html_body"] or b""),
        'Content-Type: text/html; charset="utf-8"',
    )
    for path in message["attachments"]:
        disposition = (
            f'Content-Disposition: attachment; filename="{posixpath.basename(path)}"'
        )
        with source.open(path) as workbook:
            _write_mime_part(
                stream, workbook, f"Content-Type: {WORKBOOK_MEDIA_TYPE}", disposition
            )
    _write_lines(stream, f"--{_MIME_BOUNDARY}--")


def _headers(message: dict) -> dict[str, str | None]:
    headers = {"From": message["sender"]}
    for column, header in _RECIPIENT_HEADERS.items():
        headers[header] = ",\r\n ".join(message[header]) or None
        if column in _RAW_RECIPIENT_HEADERS and message[column] != (
            ",".join(message[header]) or None
        ):
            headers[_RAW_RECIPIENT_HEADERS[column]] = _encode_header_value(
                message[column]
            )
    return {
        **headers,
        "Subject": _encode_header_value(message["subject"] or ""),
        "Date": message["date"],
        "X-Report-Key": message["group_key"],
        "X-Unsent": "1" if message["is_draft"] or not message["To"] else None,
        "MIME-Version": "1.0",
        "Content-Type": f'multipart/mixed; boundary="{_MIME_BOUNDARY}"',
    }


def _encode_header_value(text: str) -> str:
    """Encode ``text`` losslessly as a folded RFC 2047 header value."""
    encoded_words = (
        base64.b64encode("".join(chars).encode()).decode()
        for chars in batched(text, _CHARS_PER_ENCODED_WORD)
    )
    return "\r\n ".join(f"=?utf-8?b?{word}?=" for word in encoded_words)


def _write_mime_part(stream: BinaryIO, content: BinaryIO, *headers: str) -> None:
    _write_lines(
        stream, f"--{_MIME_BOUNDARY}", *headers, "Content-Transfer-Encoding: base64", ""
    )
    while chunk := content.read(_CHUNK_BYTES):
        stream.write(base64.encodebytes(chunk).replace(b"\n", b"\r\n"))


def _write_lines(stream: BinaryIO, *lines: str) -> None:
    stream.write("".join(f"{line}\r\n" for line in lines).encode())


def _decode_files(batches: Batches, source: TaskFolder) -> Batches:
    for batch in batches:
        for file_name in batch["file_name"].to_pylist():
            with io.BufferedReader(source.open(file_name)) as file:
                yield pa.RecordBatch.from_pylist(
                    [{"file_name": file_name, **_decode_message(file)}],
                    _DECODED_MAIL_SCHEMA,
                )


def _decode_message(file: BinaryIO) -> dict:
    message = HeaderParser(policy=policy.default).parsestr(
        _read_until_boundary(file).decode()
    )
    recipients = {
        column: (
            ",".join(address.addr_spec for address in message[header].addresses)
            if header in message
            else None
        )
        for column, header in _RECIPIENT_HEADERS.items()
    }
    parts = _parts(file)
    body = next(parts).decode()
    row_counts = list(map(count_data_rows, parts))
    return {
        "group_key": message["X-Report-Key"],
        "sender": message["From"],
        **{
            column: message.get(header, recipients[column])
            for column, header in _RAW_RECIPIENT_HEADERS.items()
        },
        **{f"{column}s": addresses for column, addresses in recipients.items()},
        "subject": message["Subject"],
        "html_body": body,
        "is_draft": "X-Unsent" in message,
        "n_attachments": len(row_counts),
        "n_attached_rows": sum(row_counts),
    }


def _parts(file: BinaryIO) -> Iterator[bytes]:
    while part := _read_until_boundary(file):
        yield base64.b64decode(part.partition(b"\r\n\r\n")[2])


def _read_until_boundary(file: BinaryIO) -> bytes:
    return b"".join(takewhile(lambda line: not line.startswith(b"--"), file))
