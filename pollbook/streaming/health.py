"""Streaming job that monitors the health of all collectors."""

from pyspark.sql import DataFrame

from pollbook.operators.health import capture_health
from pollbook.operators.latest import last_row_per_key
from pollbook.schemas import CAPTURE_TABLES, TIMESTAMP, LONG, STRING, columns
from pollbook.sinks.upserts import UpsertTable
from pollbook.sources.captures import union_captures
from pollbook.streaming.stream import StreamingJob

_HOURLY_COUNTS_SCHEMA = columns(
    source=STRING,
    hour_start=TIMESTAMP,
    captures=LONG,
    no_response=LONG,
    http_errors=LONG,
    rate_limited=LONG,
    late=LONG,
)


def _get_latest_counts(hours: DataFrame) -> DataFrame:
    return last_row_per_key(hours, ["source", "hour_start"], ["captures"])


class HealthStream(StreamingJob):
    """Maintain hourly counts of errors and late arrivals. A late capture updates the hour in which it was polled."""

    name = "health"
    inputs = CAPTURE_TABLES
    output_mode = "update"

    @property
    def _hours(self) -> UpsertTable:
        return self._upsert_table("hours", _HOURLY_COUNTS_SCHEMA, _get_latest_counts)

    def transform(self, **inputs: DataFrame) -> DataFrame:
        return capture_health(union_captures(inputs))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()
