"""Streaming job that creates an alert for the rep when a request's shipment is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_date

from fieldpost.functions.lines import RETURNED
from fieldpost.functions.mail import address_or_null
from fieldpost.operators.filters import filter_in
from fieldpost.operators.skew import HotGroups
from fieldpost.operators.versions import VersionedTable
from fieldpost.plans.reports.recipients import with_disposition
from fieldpost.schema import LINE_KEY, UPDATE_ORDER
from fieldpost.settings import Run
from fieldpost.sinks.batches import KeyedTable
from fieldpost.sources.tables import read_roster
from fieldpost.storage import materialize
from fieldpost.streaming.job import StreamJob, read_feed_stream

_RETURN_COLUMNS = [*UPDATE_ORDER, "rep_code", "rto_reason", "docket_no"]
_RETURN_SCHEMA = (
    "request_id string, item_code string, changed_at timestamp_ntz, update_id bigint, rep_code bigint, "
    "rto_reason string, docket_no string"
)
_SCHEMA = (
    "request_id string, returned_at timestamp_ntz, rep_code bigint, rto_reason string, docket_no string, "
    "n_items bigint, to_addr string, disposition string"
)


def stream_return_alerts(
    spark: SparkSession, tables_dir: str, run: Run = Run()
) -> DataFrame:
    """Process new change feed records and return one alert per request with a returned shipment."""
    return ReturnAlertStream(spark, run, read_roster(spark, tables_dir)).catch_up(
        read_feed_stream(spark, tables_dir)
    )


class ReturnAlertStream(StreamJob):
    """Stores the earliest return per line and upserts the alert of each request with a return in the micro-batch."""

    name = "return_alerts"

    def __init__(self, spark: SparkSession, run: Run, roster: VersionedTable):
        super().__init__(spark, run)
        self._roster = roster
        self._returns = KeyedTable(
            spark, f"{self.folder}/returns", _RETURN_SCHEMA, LINE_KEY
        )
        self._alerts = KeyedTable(
            spark, f"{self.folder}/alerts", _SCHEMA, ["request_id"]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        earliest = F.min(struct(*_RETURN_COLUMNS)).alias("earliest")
        returns = (
            filter_in(source, "status", [RETURNED]).groupBy(*LINE_KEY).agg(earliest)
        )
        return returns.select(*LINE_KEY, "earliest.*")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_requests = self._returns.write(batch_id, batch_df).select("request_id")
        returns = materialize(
            self._returns.read(before=batch_id + 1, only=affected_requests)
        )
        self._alerts.write(batch_id, build_return_alerts(returns, self._roster))

    def result(self) -> DataFrame:
        return self._alerts.read()


def build_return_alerts(returns: DataFrame, roster: VersionedTable) -> DataFrame:
    """Build one alert per request from its earliest return, using the rep's roster email as of the return date."""
    return_struct = struct(*_RETURN_COLUMNS)
    requests = (
        returns.groupBy(*LINE_KEY)
        .agg(F.min(return_struct).alias("first"))
        .groupBy("request_id")
        .agg(F.min("first").alias("first"), count("*").alias("n_items"))
        .select("request_id", "first.*", "n_items")
        .withColumns({"returned_at": col("changed_at"), "day": to_date("changed_at")})
    )
    requests_with_email = roster.attach(
        requests,
        HotGroups(returns, ["rep_code"]),
        "day",
        {"email": "email"},
        "request_id",
    )
    return with_disposition(
        requests_with_email.withColumn("to_addr", address_or_null("email"))
    )
