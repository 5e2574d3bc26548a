"""Generate missing summaries with a language model, caching responses to avoid paying for duplicate requests."""

import uuid
from collections.abc import Callable
from functools import partial
from math import ceil
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    sha2,
    xxhash64,
)

from pollbook.functions.labels import first_matching_label
from pollbook.functions.text import name_key
from pollbook.jobs.workspace import Workspace
from pollbook.operators.enrichment import apply_summaries
from pollbook.operators.summaries import (
    RESPONSE_SCHEMA,
    ChatModel,
    PromptStyle,
    ask_model,
    build_prompts,
)
from pollbook.schemas import STRING, columns
from pollbook.session import materialize
from pollbook.sinks.commits import AppendOnlyTable, check_label
from pollbook.sinks.quarantine import split_rejects
from pollbook.sources.repositories import with_summary

# A restart repeats at most one batch of calls. A batch consists of hash-assigned chunks of about this many rows.
WAVE_ROWS = 500
# Each batch costs a Spark job and a commit, so batches grow to as many chunks as the model handles in this time.
TARGET_BATCH_SECONDS = 30
_MAX_BATCH_GROWTH = 4

_OUTCOMES_SCHEMA = columns(name_key=STRING, outcome=STRING)


def _validate_responses(responses: DataFrame) -> DataFrame:
    reason = first_matching_label(
        model_error=isnotnull("error"), no_content=isnull("ai_summary")
    )
    return with_summary(responses).withColumn("reject_reason", reason).drop("payload")


def _next_batch_chunk_count(batch: DataFrame, seconds: float) -> int:
    """Estimate how many chunks fit in ``TARGET_BATCH_SECONDS`` at the throughput of ``batch``.

    Failed requests are excluded because they may return immediately.
    """
    growth = TARGET_BATCH_SECONDS / max(
        seconds, TARGET_BATCH_SECONDS / _MAX_BATCH_GROWTH
    )
    return max(1, int(batch.where(isnull("error")).count() * growth / WAVE_ROWS))


def _request_in_batches(
    prompts: DataFrame,
    response_table: AppendOnlyTable,
    call_model: Callable[[DataFrame], DataFrame],
    wave_rows: int | None,
    after_wave: Callable[[int], None] | None,
) -> DataFrame:
    """Send all ``prompts`` and commit the responses per batch, so that an interruption loses at most one batch."""
    prompts = materialize(prompts, "prompts")
    num_chunks = ceil(prompts.count() / (WAVE_ROWS if wave_rows is None else wave_rows))
    prompts = prompts.withColumn("lot", pmod(xxhash64("prompt_id"), max(num_chunks, 1)))
    if num_chunks > 1:
        # Sort so that Parquet statistics let each batch skip the other chunks, without needing a file per chunk.
        prompts = materialize(prompts.orderBy("lot"), "lots")
    batch_labels, chunks_done, batch_chunks = [], 0, 1
    while chunks_done < num_chunks:
        batch_labels.append(f"wave-{uuid.uuid4().hex}")
        start_time = monotonic()
        batch = response_table.append(
            call_model(
                prompts.where(
                    col("lot").between(chunks_done, chunks_done + batch_chunks - 1)
                )
            ),
            batch_labels[-1],
        )
        chunks_done = min(chunks_done + batch_chunks, num_chunks)
        if wave_rows is None and chunks_done < num_chunks:
            batch_chunks = _next_batch_chunk_count(batch, monotonic() - start_time)
        if after_wave:
            after_wave(ceil((num_chunks - chunks_done) / batch_chunks))
    return response_table.read_runs(batch_labels)


def summarize(
    space: Workspace,
    model: ChatModel,
    style: PromptStyle | None = None,
    concurrency: int = 8,
    wave_rows: int | None = None,
    only: DataFrame | None = None,
    run_id: str | None = None,
    after_wave: Callable[[int], None] | None = None,
) -> DataFrame:
    """Fill in missing summaries and return the entities with their ``outcome``: generated, failed or skipped.

    Raw responses are cached by request hash before they are used. A rerun only sends requests without a valid
    cached response, so only failures are retried; a completed ``run_id`` sends no requests.
    ``only`` restricts the run to its ``name_key`` values. ``wave_rows`` sets a fixed batch size; otherwise batches
    start at ``WAVE_ROWS`` and adapt to the model's throughput. ``after_wave`` is called after each batch with the
    number of batches remaining at the current size.
    """
    if not space.entities.exists():
        space.require("entities")
    label = f"{check_label(run_id or uuid.uuid4().hex)}.summarized"
    outcome_table = space.journal("summary_outcomes", _OUTCOMES_SCHEMA)
    if label not in space.entities.labels():
        entities = space.current_entities()
        prompts = build_prompts(entities, style or PromptStyle()).select(
            name_key(), sha2("request_json", 256).alias("prompt_id"), "request_json"
        )
        prompts = (
            prompts if only is None else prompts.join(only, "name_key", "left_semi")
        )
        response_table = space.journal("model_answers", RESPONSE_SCHEMA)
        call_model = partial(ask_model, model=model, concurrency=concurrency)
        cached = _validate_responses(response_table.read()).where(
            isnull("reject_reason")
        )
        new_responses = _request_in_batches(
            prompts.join(cached, "prompt_id", "left_anti"),
            response_table,
            call_model,
            wave_rows,
            after_wave,
        )

        results = cached.join(prompts, "prompt_id", "left_semi").unionByName(
            _validate_responses(new_responses)
        )
        generated, failed = split_rejects(
            results, space.path("screened/summary"), label
        )
        attempted = generated.unionByName(failed, allowMissingColumns=True)
        outcome = first_matching_label(
            generated=isnull("reject_reason"), failed=lit(True)
        )
        outcome_table.append(attempted.withColumn("outcome", outcome), label)
        space.entities.overwrite(apply_summaries(entities, generated), label)
    committed = space.entities.read()
    joined = committed.join(
        outcome_table.read_runs([label]), name_key() == col("name_key"), "left"
    )
    return joined.select(
        *committed.columns, coalesce("outcome", lit("skipped")).alias("outcome")
    )
