"""Tests for running jobs and queries through the CLI."""

import pytest
from pyspark.errors import AnalysisException

from pollbook import cli
from pollbook.folders import HadoopDirectory
from pollbook.schemas import CAPTURE_TABLES
from pollbook.session import new_temp_path
from pollbook.sources.captures import read_captures
from pollbook.sources.landing import land_captures
from pollbook.sources.tables import read_input
from pollbook.streaming.usage import LibraryStream
from tests.building import (
    NOW,
    at,
    completion,
    make_entity,
    game,
    write_input_tables,
    make_library_capture,
    collect_sorted,
    make_workspace,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, monkeypatch):
    """Return the CLI entry point, patched to use the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return cli.main


def test_query_parameters_are_exposed_as_cli_options(spark, tmp_path, run):
    data_dir = write_input_tables(tmp_path, entities=[make_entity("a/b")])
    run(
        [
            "query",
            "plan_detail_requests",
            "--inputs",
            data_dir,
            "--output",
            data_dir,
            "--base-url",
            "own.example/",
        ]
    )
    report_df = spark.read.parquet(
        f"{data_dir}/reports/plan_detail_requests/00000001-version"
    )
    assert collect_sorted(report_df, "url") == [
        ("own.example/a/b",),
        ("own.example/a/b/readme",),
    ]


def test_command_persists_report_and_cleans_up_intermediate_tables(
    spark, sample, tmp_path, run
):
    temp_dir = HadoopDirectory(spark, new_temp_path(spark, "any").rpartition("/")[0])
    entries_before = set(temp_dir.children())
    run(
        [
            "query",
            "co_played_games",
            "--inputs",
            sample(0.001),
            "--output",
            str(tmp_path),
        ]
    )
    assert set(temp_dir.children()) == entries_before
    assert not spark.read.parquet(
        f"{tmp_path}/reports/co_played_games/00000001-version"
    ).isEmpty()


def test_stream_processes_backlog_one_file_per_micro_batch(spark, tmp_path, run):
    for owner_id in (1, 2):
        workspace = make_workspace(
            spark,
            tmp_path,
            library_captures=[make_library_capture(owner_id, owner_id, NOW, game(7))],
        )
    run(
        [
            "stream",
            "libraries",
            "--inputs",
            workspace.inputs,
            "--output",
            workspace.output,
            "--max-files",
            "1",
        ]
    )
    assert len(list(tmp_path.glob("output/streams/libraries/libraries/*"))) == 2
    assert collect_sorted(LibraryStream(workspace).result(), "owner_id") == [(1,), (2,)]


def test_unpack_landing_restores_capture_tables(spark, sample, tmp_path, run):
    landing_dir = str(tmp_path / "landing")
    unpacked_dir = str(tmp_path / "unpacked")
    land_captures(read_captures(spark, sample(0.001)), landing_dir)
    run(["unpack-landing", "--inputs", landing_dir, "--output", unpacked_dir])
    for table in CAPTURE_TABLES:
        assert_same_rows(
            read_input(spark, unpacked_dir, table),
            read_input(spark, sample(0.001), table),
        )


def test_summarize_uses_configured_model_url(spark, tmp_path, run):
    # Stub the model service with a file containing a canned response.
    (tmp_path / "chat").mkdir()
    (tmp_path / "chat/completions").write_text(completion(0, "any", "摘要")["body"])
    workspace = make_workspace(
        spark, tmp_path, entities=[make_entity("acme/widget", readme="text")]
    )
    model_args = ["--model-url", tmp_path.as_uri(), "--model", "any"]
    run(
        [
            "summarize",
            "--inputs",
            workspace.inputs,
            "--output",
            workspace.output,
            *model_args,
        ]
    )
    assert collect_sorted(workspace.entities.read(), "ai_summary") == [("摘要",)]


@pytest.mark.parametrize(
    "job",
    [
        "compact-ledger --cutoff 2024-03-01T00:00Z",
        "summarize --model-url none --model none",
        "catch-up",
    ],
)
def test_missing_input_directory_fails_without_creating_output(tmp_path, run, job):
    with pytest.raises((FileNotFoundError, AnalysisException), match="mistyped"):
        run(
            [
                *job.split(),
                "--inputs",
                str(tmp_path / "mistyped"),
                "--output",
                str(tmp_path / "output"),
            ]
        )
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize(
    "settings",
    [[], ["--run-id", "a/b"], ["--run-id", "a", "--as-of", "2024-03-14T23:00"]],
)
def test_invalid_arguments_fail_before_spark_starts(monkeypatch, settings):
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit):
        cli.main(["load-and-enrich", "--inputs", "in", "--output", "out", *settings])
