"""Parsers for repository responses: details, READMEs and LLM-generated summaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    try_validate_utf8,
)

from pollbook import schemas
from pollbook.functions.clock import parse_utc_epoch_seconds
from pollbook.functions.labels import first_matching_label
from pollbook.functions.payload import (
    as_integer,
    as_string,
    has_value,
    payload_reject_conditions,
    with_payload,
)
from pollbook.functions.text import decode_base64, strip
from pollbook.sources.captures import (
    finalize_parse,
    is_http_ok,
    filter_by_endpoint,
    deduplicate_captures,
)

GONE_STATUSES = (404, 410)
DETAIL_COLUMNS = [
    "fork_num",
    "star_num",
    "license",
    "last_updated",
    "created_at",
    "about",
    "about_link",
]

_DETAIL_SCHEMA = (
    "struct<message: variant, forks_count: variant, stargazers_count: variant, license: variant,"
    " pushed_at: variant, created_at: variant, description: variant, homepage: variant>"
)
_COMPLETION_SCHEMA = "struct<choices: array<struct<message: struct<content: variant>>>>"


def parse_details(captures: DataFrame) -> DataFrame:
    """Parse each detail response into a row with ``DETAIL_COLUMNS``. Only the two timestamps are required."""
    payload = col("payload")
    license_struct = payload["license"].try_cast("struct<name: variant>")
    count_fields = {
        "fork_num": payload["forks_count"],
        "star_num": payload["stargazers_count"],
    }
    text_fields = {
        "license": license_struct["name"],
        "about": payload["description"],
        "about_link": payload["homepage"],
    }
    parsed_df = with_payload(
        filter_by_endpoint(captures, "detail"), _DETAIL_SCHEMA
    ).withColumns(
        {
            **{name: as_integer(value) for name, value in count_fields.items()},
            **{name: as_string(value) for name, value in text_fields.items()},
            "last_updated": parse_utc_epoch_seconds(as_string(payload["pushed_at"])),
            "created_at": parse_utc_epoch_seconds(as_string(payload["created_at"])),
        }
    )
    cast_failures = [
        has_value(value) & isnull(name)
        for name, value in (count_fields | text_fields).items()
    ]
    length_violations = [
        length(name) > limit for name, limit in schemas.DETAIL_MAX_LENGTHS.items()
    ]
    return finalize_parse(
        parsed_df,
        gone=col("http_status").isin(*GONE_STATUSES),
        no_response=isnull("http_status") | isnull("body"),
        http_error=col("http_status") != 200,
        **payload_reject_conditions(),
        service_error=payload["message"].isNotNull(),
        bad_time=isnull("last_updated") | isnull("created_at"),
        wrong_type=greatest(
            *cast_failures, has_value(payload["license"]) & license_struct.isNull()
        ),
        overlong_text=greatest(*length_violations),
    )


def classify_details(captures: DataFrame) -> DataFrame:
    """Classify each detail response as ``ok``, ``gone`` or ``retry``.

    ``outcome`` detects deletions from the HTTP status. ``outcome_compat`` follows the legacy rule, which treats
    any body with a ``message`` as a deletion and so also marks rate-limited requests as ``gone``.
    """
    status = col("http_status")
    has_message = isnotnull("payload.message")
    is_valid = isnotnull("payload") & ~has_message
    outcome = first_matching_label(
        gone=status.isin(*GONE_STATUSES), ok=(status == 200) & is_valid, retry=lit(True)
    )
    legacy_outcome = first_matching_label(
        gone=has_message, ok=is_valid, retry=lit(True)
    )
    classified_df = with_payload(
        filter_by_endpoint(captures, "detail"), "struct<message: variant>"
    ).select(
        "capture_id",
        "repository_name",
        "captured_at",
        outcome.alias("outcome"),
        legacy_outcome.alias("outcome_compat"),
    )
    return deduplicate_captures(classified_df)


def parse_documents(captures: DataFrame) -> DataFrame:
    """Parse each README response into a row with the full decoded ``readme``, rejecting invalid base64 or UTF-8."""
    parsed_df = (
        with_payload(filter_by_endpoint(captures, "readme"), "struct<content: variant>")
        .withColumn(
            "_encoded",
            regexp_replace(as_string(col("payload.content")), r"(?U)\s+", ""),
        )
        .withColumn("_bytes", decode_base64(col("_encoded")))
        .withColumn("readme", try_validate_utf8(col("_bytes").cast("string")))
    )
    return finalize_parse(
        parsed_df,
        no_response=isnull("body"),
        **payload_reject_conditions(),
        no_content=isnull("_encoded"),
        bad_base64=isnull("_bytes"),
        bad_utf8=isnull("readme"),
    ).drop("_encoded", "_bytes")


def with_summary(responses_df: DataFrame) -> DataFrame:
    """Add ``ai_summary``: the stripped text of the first chat completion choice in ``body``, or null."""
    content = get("payload.choices", 0)["message"]["content"]
    return with_payload(responses_df, _COMPLETION_SCHEMA).withColumn(
        "ai_summary", strip(as_string(content))
    )


def parse_completions(captures: DataFrame) -> DataFrame:
    """Parse each captured LLM response into a row with its ``ai_summary``."""
    return finalize_parse(
        with_summary(filter_by_endpoint(captures, "completion")),
        no_response=isnull("http_status") | isnull("body"),
        http_error=~is_http_ok(),
        **payload_reject_conditions(),
        no_content=isnull("ai_summary"),
    )


PARSERS = {
    "detail": parse_details,
    "readme": parse_documents,
    "completion": parse_completions,
}
