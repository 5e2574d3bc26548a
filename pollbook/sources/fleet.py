"""Parsers for fleet service responses: instance lists and power-on results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    forall,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from pollbook.functions.clock import parse_offset_timestamp
from pollbook.functions.payload import (
    as_boolean,
    as_string,
    is_null_or_type,
    payload_reject_conditions,
    with_payload,
)
from pollbook.sources.captures import (
    finalize_parse,
    is_http_ok,
    filter_by_endpoint,
    deduplicate_captures,
)

# The service's success code, and the fallback message ("unknown error") for failures that have no message.
SUCCESS_CODE = "Success"
UNKNOWN_ERROR_MESSAGE = "未知错误"

_ENVELOPE_FIELDS = "code: variant, msg: variant"
_INSTANCE_FIELDS = "uuid: variant, status: variant, stopped_at: struct<`Time`: variant, Valid: variant>"


def _with_envelope_status(captures: DataFrame, fields_ddl: str) -> DataFrame:
    is_success = is_http_ok() & as_string(col("payload.code")).eqNullSafe(SUCCESS_CODE)
    error_message = coalesce(as_string(col("payload.msg")), lit(UNKNOWN_ERROR_MESSAGE))
    return (
        with_payload(captures, f"struct<{fields_ddl}>")
        .withColumn("passed", is_success)
        .withColumn("error_message", when(~col("passed"), error_message))
    )


def check_envelopes(captures: DataFrame) -> DataFrame:
    """Return one row per capture with a ``passed`` flag and, on failure, the service's ``error_message``."""
    return deduplicate_captures(
        _with_envelope_status(captures, _ENVELOPE_FIELDS).drop("payload", "body")
    )


def _cast_instance(raw: Column) -> Column:
    is_valid = as_boolean(raw["stopped_at"]["Valid"])
    return struct(
        as_string(raw["uuid"]).alias("instance_uuid"),
        as_string(raw["status"]).alias("instance_status"),
        is_valid.alias("stopped_valid"),
        when(
            is_valid, parse_offset_timestamp(as_string(raw["stopped_at"]["Time"]))
        ).alias("stopped_time"),
    )


def _is_missing_stop_time(instance: Column) -> Column:
    is_valid = instance["stopped_valid"]
    return is_valid.isNull() | (is_valid & instance["stopped_time"].isNull())


def parse_instance_lists(captures: DataFrame) -> DataFrame:
    """Parse each instance list into a row with an ``instances`` array. Failures retain their ``error_message``.

    A single malformed instance rejects the whole list, because a dropped instance might be running.
    """
    raw_instances = col("payload.data.list")
    fields_ddl = (
        f"{_ENVELOPE_FIELDS}, data: struct<list: array<struct<{_INSTANCE_FIELDS}>>>"
    )
    parsed_df = _with_envelope_status(
        filter_by_endpoint(captures, "instances").drop("instance_uuid"), fields_ddl
    )
    return finalize_parse(
        parsed_df.withColumn("instances", transform(raw_instances, _cast_instance)),
        no_response=isnull("http_status") | isnull("body"),
        http_error=~is_http_ok(),
        **payload_reject_conditions(),
        service_error=~col("passed"),
        no_instance_list=raw_instances.isNull(),
        bad_uuid=exists("instances.instance_uuid", isnull),
        bad_status=~forall(
            raw_instances,
            lambda instance: is_null_or_type(instance["status"], "STRING"),
        ),
        bad_stop_time=exists("instances", _is_missing_stop_time),
    )


def flatten_instances(instance_lists_df: DataFrame) -> DataFrame:
    """Explode valid lists into one row per instance, keeping the position as a downstream tiebreaker."""
    capture_cols = ["capture_id", "account_id", "captured_at"]
    exploded_df = instance_lists_df.select(
        *capture_cols, posexplode("instances").alias("pos", "instance")
    )
    return exploded_df.select(*capture_cols, "pos", "instance.*")
