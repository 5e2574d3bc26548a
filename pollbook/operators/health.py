"""Health metrics for the collectors."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    window,
)

from pollbook.functions.clock import add_duration, to_utc_date
from pollbook.operators.latest import CAPTURE_ORDER
from pollbook.session import prepare_for_join, materialize

RATE_LIMIT_STATUSES = (403, 429)
LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)


def capture_health(captures: DataFrame) -> DataFrame:
    """Count errors, rate-limited requests and late arrivals per source and poll hour, in batch or streaming mode."""
    status = col("http_status")
    return (
        captures.select(
            "table_name",
            "capture_id",
            "source",
            "captured_at",
            "landed_at",
            "http_status",
        )
        .dropDuplicates(["table_name", "capture_id", "captured_at"])
        .groupBy("source", window("captured_at", "1 hour").alias("hour_start"))
        .agg(
            count("*").alias("captures"),
            count_if(status.isNull()).alias("no_response"),
            count_if(status >= 400).alias("http_errors"),
            count_if(status.isin(*RATE_LIMIT_STATUSES)).alias("rate_limited"),
            count_if(
                col("landed_at") > add_duration("captured_at", LATE_ARRIVAL_THRESHOLD)
            ).alias("late"),
        )
        .withColumn("hour_start", col("hour_start.start"))
    )


def reject_summary(parsed_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Count rejected captures per source, day and reason, with their share of the source's captures that day."""
    parse_results = (
        df.select(
            lit(source).alias("source"),
            to_utc_date("captured_at").alias("poll_date"),
            "reject_reason",
        )
        for source, df in parsed_by_source.items()
    )
    daily_total = F.sum("captures").over(Window.partitionBy("source", "poll_date"))
    return (
        reduce(DataFrame.union, parse_results)
        .groupBy("source", "poll_date", "reject_reason")
        .agg(count("*").alias("captures"))
        .withColumn("share", col("captures") / daily_total)
        .where(isnotnull("reject_reason"))
    )


def failing_polls(parsed_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Count failures since the last success for each source and ``request_key`` whose latest response was rejected."""
    keys = ["source", "request_key"]
    order = struct(*CAPTURE_ORDER)
    parse_results = (
        df.select(
            lit(source).alias("source"),
            "request_key",
            *CAPTURE_ORDER,
            "http_status",
            "reject_reason",
        )
        for source, df in parsed_by_source.items()
    )
    responses = materialize(reduce(DataFrame.union, parse_results), "verdicts")
    latest = responses.groupBy(keys).agg(
        F.max(struct(*CAPTURE_ORDER, "http_status", "reject_reason")).alias("last"),
        F.max(when(isnull("reject_reason"), order)).alias("good"),
    )
    return (
        responses.join(
            prepare_for_join(latest.where(isnotnull("last.reject_reason")), "failing"),
            keys,
        )
        .where(isnull("good") | (order > col("good")))
        .groupBy(*keys, "last", "good")
        .agg(count("*").alias("failures"), F.min("captured_at").alias("failing_since"))
        .select(
            *keys,
            "failures",
            "failing_since",
            col("last.captured_at").alias("last_tried_at"),
            "last.http_status",
            col("good.captured_at").alias("last_good_at"),
        )
    )
