"""Prompt construction and batch inference for repository summaries."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    isnotnull,
    lit,
    struct,
    substring,
    to_json,
)

from pollbook import schemas
from pollbook.functions.text import is_blank

# Takes a chat request as JSON text, returns the chat completion as JSON text, and raises on failure.
ChatModel = Callable[[str], str]

# The prompts used to generate the stored summaries. The system message asks for a concise Chinese
# summary of 100 to 200 characters; the user message template takes the name, description and readme.
SYSTEM_MESSAGE = "根据描述和 README 为该项目生成简洁的 100-200 字中文摘要。"
USER_MESSAGE_TEMPLATE = "\n仓库名：%s\n描述: %s\n\n----\n<README>\n%s\n</README>"

RESPONSE_SCHEMA = schemas.columns(
    name_key=schemas.STRING,
    prompt_id=schemas.STRING,
    body=schemas.STRING,
    error=schemas.STRING,
)


@dataclass(frozen=True)
class PromptStyle:
    """Summary prompt settings. The readme is truncated to ``readme_chars`` characters to fit the context window."""

    model: str = "summary-small"
    system_message: str = SYSTEM_MESSAGE
    user_message: str = USER_MESSAGE_TEMPLATE
    readme_chars: int = 2000


def lacks_summary() -> Column:
    """Return a predicate for entities that have a readme but no summary yet."""
    return isnotnull("readme") & is_blank("ai_summary")


def build_prompts(entities: DataFrame, config: PromptStyle) -> DataFrame:
    """Build the system message, user message and JSON chat request for each entity that lacks a summary."""
    user_message = format_string(
        config.user_message,
        "repository_name",
        coalesce("about", lit("")),
        substring("readme", 1, config.readme_chars),
    )
    messages = [
        struct(lit(role).alias("role"), col(f"{role}_message").alias("content"))
        for role in ("system", "user")
    ]
    request = struct(
        lit(config.model).alias("model"), array(messages).alias("messages")
    )
    return (
        entities.where(lacks_summary())
        .select(
            "repository_name",
            lit(config.system_message).alias("system_message"),
            user_message.alias("user_message"),
        )
        .withColumn("request_json", to_json(request))
    )


def ask_model(prompts: DataFrame, model: ChatModel, concurrency: int) -> DataFrame:
    """Call ``model`` once per prompt, using at most ``concurrency`` parallel tasks.

    Each output row holds either the raw response ``body`` or the ``error`` for that request. Spark may evaluate
    a plan more than once, so materialize the result before using it.
    """

    def call_model(request: str) -> tuple[str | None, str | None]:
        try:
            return pa.scalar(model(request), pa.string()).as_py(), None
        except Exception as exc:
            return None, repr(exc)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [call_model(request.as_py()) for request in batch["request_json"]]
            bodies = pa.array([body for body, _ in results], pa.string())
            errors = pa.array([error for _, error in results], pa.string())
            yield pa.record_batch(
                [batch["name_key"], batch["prompt_id"], bodies, errors],
                names=RESPONSE_SCHEMA.names,
            )

    requests = prompts.select("name_key", "prompt_id", "request_json")
    return requests.repartition(concurrency, "name_key").mapInArrow(
        process_batches, RESPONSE_SCHEMA
    )
