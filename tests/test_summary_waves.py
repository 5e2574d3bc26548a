"""Test how many model responses are persisted per batch (wave). Models and latencies are simulated."""

from itertools import count

import pytest

from pollbook.chat_models import dry_run_model
from pollbook.jobs import summaries
from pollbook.session import materialize
from tests.building import make_entity, collect_sorted, make_workspace


@pytest.mark.parametrize(
    ("seconds", "text", "wave_rows", "waves"),
    [(1, "text", None, 2), (60, "text", None, 3), (1, "", None, 3), (1, "text", 20, 3)],
    ids=["fast", "slow", "failing", "fixed"],
)
def test_batch_size_grows_only_on_fast_successful_responses(
    spark, tmp_path, monkeypatch, seconds, text, wave_rows, waves
):
    monkeypatch.setattr(summaries, "WAVE_ROWS", 20)
    monkeypatch.setattr(summaries, "monotonic", count(step=seconds).__next__)
    workspace = make_workspace(
        spark,
        tmp_path,
        entities=[make_entity(f"a/{i}", readme=text) for i in range(60)],
    )
    remaining_batch_counts = []
    result_df = summaries.summarize(
        workspace,
        dry_run_model,
        concurrency=2,
        wave_rows=wave_rows,
        after_wave=remaining_batch_counts.append,
    )
    assert remaining_batch_counts == list(reversed(range(waves)))
    assert (
        collect_sorted(result_df, "outcome")
        == [("generated" if text else "failed",)] * 60
    )
    assert (
        workspace.journal("model_answers", summaries.RESPONSE_SCHEMA).read().count()
        == 60
    )


def test_does_not_write_one_prompt_file_per_batch(spark, tmp_path, monkeypatch):
    materialized_files = []

    def materialize_spy(*args, **kwargs):
        materialized_df = materialize(*args, **kwargs)
        materialized_files.extend(materialized_df.inputFiles())
        return materialized_df

    def interrupt(_):
        raise InterruptedError

    monkeypatch.setattr(summaries, "materialize", materialize_spy)
    workspace = make_workspace(
        spark,
        tmp_path,
        entities=[make_entity(f"a/{i}", readme="text") for i in range(200)],
    )
    with pytest.raises(InterruptedError):
        summaries.summarize(
            workspace, dry_run_model, concurrency=2, wave_rows=5, after_wave=interrupt
        )
    assert 0 < len(materialized_files) < 10
