"""End-to-end tests for the ranking, enrichment and summary jobs."""

import json
from datetime import timedelta

import pytest
from pyspark import TaskContext

from pollbook.chat_models import dry_run_model
from pollbook.jobs.repositories import enrich, load_and_enrich, load_rankings
from pollbook.jobs.summaries import summarize
from pollbook.jobs.workspace import Workspace
from pollbook.operators.enrichment import refresh_candidates
from pollbook.operators.quality import ConstraintViolation
from pollbook.operators.rankings import upsert_entities
from pollbook.plans.common import load_duckdb_sql
from pollbook.plans.enrichment.queries import ranking_and_enrichment_job
from pollbook.plans.rankings.queries import ranking_job
from pollbook.sinks.commits import AppendOnlyTable
from tests import brute_force
from tests.building import (
    NOW,
    NOW_EPOCH,
    make_arrow_table,
    article,
    at,
    completion,
    detail,
    make_entity,
    date_at,
    page,
    make_ranking,
    readme,
    collect_sorted,
    table,
    make_workspace,
)
from tests.comparing import assert_same_rows, connect_duckdb
from tests.odd_rows import generate_edge_case_rows

STATISTICS = (
    "repository_name",
    "repo_language",
    "star_num",
    "top_in_trending",
    "in_trending_time",
)
DAY = 86_400

PAGES = [
    page(
        1,
        at(10, 8),
        article("acme/one"),
        article("Acme/Two", language="Go"),
        article("acme/three"),
    ),
    page(2, at(10, 9), article("acme/two", stars=11, language="Rust")),
    page(3, at(10, 10)),
    page(
        4,
        at(12, 1),
        article("acme/one"),
        article("acme/two", stars=5),
        list_language="go",
    ),
]
EXPECTED_RANKINGS = [
    (date_at(10), 1, "acme/two"),
    (date_at(12), 1, "acme/one"),
    (date_at(12), 2, "acme/two"),
]
EXPECTED_STATISTICS = [
    ("Acme/Two", "Go", 5, 1, 2),
    ("acme/one", "Go", 10, 1, 2),
    ("acme/three", "Go", 10, 3, 1),
]


def test_load_rankings_creates_both_tables_and_is_idempotent(spark, tmp_path):
    workspace = make_workspace(spark, tmp_path, listing_captures=PAGES * 2)
    for run_id in ("first", "second"):
        assert (
            collect_sorted(
                load_rankings(workspace, run_id),
                "list_date",
                "sort_index",
                "repository_name",
            )
            == EXPECTED_RANKINGS
        )
        assert (
            collect_sorted(workspace.entities.read(), *STATISTICS)
            == EXPECTED_STATISTICS
        )
    (quarantine_path,) = tmp_path.glob(
        "output/screened/listing/00000002-*/verdict=quarantine"
    )
    assert collect_sorted(
        spark.read.parquet(str(quarantine_path)), "capture_id", "reject_reason"
    ) == [(3, "no_entries")]


def test_load_rankings_recovers_from_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    workspace = make_workspace(
        spark,
        tmp_path,
        listing_captures=PAGES,
        rankings=[make_ranking(10, 7, "acme/replaced")],
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Workspace, "write_entities")
        load_rankings(workspace, "run")
    assert not workspace.entities.exists()
    assert (
        collect_sorted(
            load_rankings(workspace, "run"),
            "list_date",
            "sort_index",
            "repository_name",
        )
        == EXPECTED_RANKINGS
    )
    assert collect_sorted(workspace.entities.read(), *STATISTICS) == EXPECTED_STATISTICS


@pytest.mark.parametrize(("count_days", "days"), [(True, (5, 2)), (False, (4, 1))])
def test_upsert_counts_only_days_after_last_trending_date(spark, count_days, days):
    existing_entities = [
        make_entity(
            "ACME/ONE",
            last_in_trending=date_at(11),
            in_trending_time=4,
            repo_language="",
        ),
        make_entity("acme/three", last_in_trending=date_at(13), star_num=99),
    ]
    observations_df = table(spark, "observations", brute_force.sightings(PAGES))
    merged_df = upsert_entities(
        table(spark, "entities", existing_entities), observations_df, count_days
    )
    assert collect_sorted(merged_df, *STATISTICS) == [
        ("ACME/ONE", "", 10, 1, days[0]),
        ("Acme/Two", "Go", 5, 1, days[1]),
        ("acme/three", "Go", 99, 3, 1),
    ]


def test_daily_upserts_match_single_batch_upsert(spark):
    tables = generate_edge_case_rows(3)
    existing_df = table(spark, "entities", tables["entities"])
    observations = tables["observations"]
    incremental_df = existing_df
    for day in sorted({row["captured_at"].date() for row in observations}):
        daily_rows = [row for row in observations if row["captured_at"].date() == day]
        incremental_df = upsert_entities(
            incremental_df, table(spark, "observations", daily_rows)
        )
    assert_same_rows(
        incremental_df,
        upsert_entities(existing_df, table(spark, "observations", observations)),
    )


def test_write_entities_rejects_case_insensitive_duplicates(spark, tmp_path):
    workspace = make_workspace(spark, tmp_path)
    with pytest.raises(ConstraintViolation):
        workspace.write_entities(
            table(spark, "entities", [make_entity("a/b"), make_entity("A/b")]), "broken"
        )
    assert not workspace.entities.exists()


def test_refresh_candidates_selects_due_entities(spark):
    fresh_fields = {
        "ai_summary": "text",
        "last_flush_time": NOW_EPOCH - 20 * DAY,
        "last_in_trending": date_at(14),
    }
    entities = [
        make_entity("exactly 20 days", **fresh_fields),
        make_entity(
            "a second older",
            **fresh_fields | {"last_flush_time": NOW_EPOCH - 20 * DAY - 1},
        ),
        make_entity(
            "old but not listed",
            **fresh_fields | {"last_flush_time": 0, "last_in_trending": date_at(13)},
        ),
        make_entity("empty summary", **fresh_fields | {"ai_summary": ""}),
        make_entity("deleted", **fresh_fields | {"ai_summary": None, "delete_time": 5}),
        make_entity("never", **fresh_fields | {"last_flush_time": None}),
    ]
    assert collect_sorted(
        refresh_candidates(table(spark, "entities", entities), NOW),
        "repository_name",
        "reason",
    ) == [
        ("a second older", "stale"),
        ("deleted", "no_summary"),
        ("never", "never_refreshed"),
    ]


def test_enrich_updates_fields_only_from_latest_responses(spark, tmp_path):
    names = [
        "full",
        "gone",
        "has summary",
        "limited",
        "no model",
        "no readme",
        "not due",
    ]
    entities_by_name = {
        name: make_entity(name, license="Old", delete_time=5) for name in names
    }
    entities_by_name["has summary"]["ai_summary"] = "kept"
    entities_by_name["not due"] |= {"ai_summary": "", "last_flush_time": 7}
    responses = [
        response
        for i, name in enumerate([*names, "unknown"])
        for response in (
            detail(100 + i, name.upper(), NOW - timedelta(hours=1), license=None),
            readme(200 + i, name if name != "no readme" else "other", "new text"),
            completion(300 + i, name, " new summary\n" if name != "no model" else None),
        )
    ]
    responses += [
        detail(1, "gone") | {"http_status": 410},
        detail(2, "limited", message="") | {"http_status": 403},
    ]
    workspace = make_workspace(
        spark,
        tmp_path,
        entities=list(entities_by_name.values()),
        repo_captures=responses * 2,
    )
    for _ in range(2):
        columns = (
            "repository_name",
            "license",
            "readme",
            "ai_summary",
            "last_flush_time",
            "delete_time",
        )
        assert collect_sorted(enrich(workspace, NOW, "run"), *columns) == [
            ("full", None, "new text", "new summary", NOW_EPOCH, 5),
            ("gone", "Old", None, None, None, NOW_EPOCH),
            ("has summary", None, "new text", "kept", NOW_EPOCH, 5),
            ("limited", "Old", None, None, None, 5),
            ("no model", None, "new text", None, NOW_EPOCH, 5),
            ("no readme", "Old", None, None, None, 5),
            ("not due", "Old", None, "", 7, 5),
        ]


def test_load_and_enrich_rerun_preserves_refreshed_values(spark, tmp_path):
    responses = [
        detail(1, "acme/one", stargazers_count=777),
        readme(2, "acme/one", ""),
        completion(3, "acme/one", "s"),
    ]
    workspace = make_workspace(
        spark, tmp_path, listing_captures=PAGES, repo_captures=responses
    )
    for _ in range(2):
        entities_df = load_and_enrich(workspace, NOW, "run")
        assert collect_sorted(entities_df.where("ai_summary = 's'"), *STATISTICS) == [
            ("acme/one", "Go", 777, 1, 2)
        ]


def test_load_and_enrich_validates_inputs_before_writing(spark, tmp_path):
    workspace = make_workspace(spark, tmp_path, listing_captures=PAGES)
    with pytest.raises(FileNotFoundError, match="repo_captures"):
        load_and_enrich(workspace, NOW, "run")
    with pytest.raises(ValueError, match="time zone"):
        load_and_enrich(workspace, NOW.replace(tzinfo=None), "run")
    with pytest.raises(ValueError, match="output"):
        Workspace(spark, workspace.inputs, "")
    assert not (tmp_path / "output").exists()


@pytest.fixture
def parsed_sample(sample):
    """Return a DuckDB connection to the sample tables, with observations replaced by the parsed listing captures."""
    connection = connect_duckdb(sample(0.01))
    pages = connection.sql("FROM listing_captures").to_arrow_table().to_pylist()
    connection.from_arrow(
        make_arrow_table("observations", brute_force.sightings(pages))
    ).create_view("observations")
    return connection


def test_ranking_job_matches_reference_sql(spark, sample, parsed_sample):
    assert_same_rows(
        ranking_job(spark, sample(0.01)),
        parsed_sample.sql(load_duckdb_sql("replace_slices")),
    )


def test_ranking_and_enrichment_job_enriches_upserted_entities(
    spark, sample, parsed_sample
):
    merged_entities = parsed_sample.sql(
        load_duckdb_sql("upsert_entities")
    ).to_arrow_table()
    parsed_sample.from_arrow(
        merged_entities.drop_columns("in_trending_time_compat")
    ).create_view("entities")
    expected = parsed_sample.sql(load_duckdb_sql("enrichment_job"))
    assert_same_rows(ranking_and_enrichment_job(spark, sample(0.01)), expected)


def test_resumed_summarize_calls_model_only_for_missing_summaries(
    spark, tmp_path, monkeypatch
):
    call_log_path = tmp_path / "calls.txt"

    def fake_model(request):
        # The README text selects the behavior: a timeout, a malformed response or a valid completion.
        text = json.loads(request)["messages"][1]["content"].splitlines()[-2]
        with open(call_log_path, "a") as log:
            log.write(text + "\n")
        if text == "fail":
            raise TimeoutError("no answer")
        return (
            "<html>"
            if text == "ramble"
            else json.dumps({"choices": [{"message": {"content": f" {text}!\n"}}]})
        )

    texts = ["a", "b", "c", "d", "fail", "ramble"]
    pending_entities = [make_entity(text, readme=text, ai_summary="") for text in texts]
    workspace = make_workspace(
        spark,
        tmp_path,
        entities=[
            *pending_entities,
            make_entity("y", readme="y", ai_summary="kept"),
            make_entity("z"),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr("pollbook.jobs.summaries.apply_summaries")
        summarize(workspace, fake_model, concurrency=2, wave_rows=3)

    assert collect_sorted(
        summarize(workspace, fake_model, concurrency=2),
        "repository_name",
        "outcome",
        "ai_summary",
    ) == [
        *((text, "generated", f"{text}!") for text in "abcd"),
        ("fail", "failed", ""),
        ("ramble", "failed", ""),
        ("y", "skipped", "kept"),
        ("z", "skipped", None),
    ]
    assert sorted(call_log_path.read_text().split()) == sorted(
        [*texts, "fail", "ramble"]
    )
    (quarantine_path,) = tmp_path.glob(
        "output/screened/summary/00000002-*/verdict=quarantine"
    )
    assert collect_sorted(
        spark.read.parquet(str(quarantine_path)), "reject_reason", "error"
    ) == [
        ("model_error", "TimeoutError('no answer')"),
        ("no_content", None),
    ]


def test_summarize_preserves_responses_when_interrupted_between_batches(
    spark, tmp_path, monkeypatch
):
    call_log_path = tmp_path / "calls.txt"
    original_append = AppendOnlyTable.append

    def fake_model(request):
        with open(call_log_path, "a") as log:
            log.write(f"{TaskContext.get().partitionId()}\n")
        return dry_run_model(request)

    def append_then_fail(*args):
        original_append(*args)
        raise InterruptedError

    workspace = make_workspace(
        spark,
        tmp_path,
        entities=[make_entity(f"a/{i}", readme="text") for i in range(30)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendOnlyTable, "append", append_then_fail)
        summarize(workspace, fake_model, concurrency=2, wave_rows=10)
    assert 0 < len(call_log_path.read_text().split()) < 30

    assert (
        collect_sorted(summarize(workspace, fake_model, concurrency=2), "outcome")
        == [("generated",)] * 30
    )
    partition_ids = call_log_path.read_text().split()
    assert len(partition_ids) == 30 and set(partition_ids) == {"0", "1"}
