"""Streaming job that emits wake-up actions for idle instances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pollbook.operators import idle
from pollbook.schemas import TIMESTAMP, LONG, STRING, columns
from pollbook.sinks.upserts import UpsertTable
from pollbook.sources.fleet import flatten_instances, parse_instance_lists
from pollbook.streaming.stream import StreamingJob

_IDLE_PERIOD_COLUMNS = {
    "account_id": LONG,
    "instance_uuid": STRING,
    "stopped_time": TIMESTAMP,
    "payload": STRING,
}
_ACTIONS_SCHEMA = columns(
    **_IDLE_PERIOD_COLUMNS, first_due_at=TIMESTAMP, last_due_at=TIMESTAMP, polls=LONG
)


def _merge_actions_by_idle_period(actions: DataFrame) -> DataFrame:
    return actions.groupBy(*_IDLE_PERIOD_COLUMNS).agg(
        F.min("first_due_at").alias("first_due_at"),
        F.max("last_due_at").alias("last_due_at"),
        F.sum("polls").alias("polls"),
    )


class IdleTargetStream(StreamingJob):
    """Emit one wake-up action per idle period, regardless of how many polls observe it.

    An idle period is identified by an instance and its stop time. Each instance list is evaluated as of its own
    poll time, so late data is never dropped.
    """

    name = "idle-targets"
    inputs = ("fleet_captures",)

    @property
    def _actions(self) -> UpsertTable:
        return self._upsert_table(
            "wake_actions", _ACTIONS_SCHEMA, _merge_actions_by_idle_period
        )

    def transform(self, fleet_captures: DataFrame) -> DataFrame:
        return parse_instance_lists(fleet_captures)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        polled_at = col("captured_at")
        instances_df = flatten_instances(self._accept(batch_df, batch_id))
        targets_df = idle.select_oldest_idle(
            instances_df, polled_at, per=["capture_id", "account_id", "captured_at"]
        )
        poll_cols = {
            "first_due_at": polled_at,
            "last_due_at": polled_at,
            "polls": lit(1),
        }
        self._actions.upsert(
            _merge_actions_by_idle_period(
                idle.plan_wake_actions(targets_df).withColumns(poll_cols)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._actions.read()
