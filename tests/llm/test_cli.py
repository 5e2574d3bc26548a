"""End-to-end CLI tests for each corpus operator, with Parquet input and output."""

import pytest
from pyspark.errors import AnalysisException

from pollbook.llm import cli
from tests.llm.corpora import generate_text

# The toxic text and the password are synthetic test data.
TEXTS = [
    generate_text(1, 60),
    generate_text(1, 60),
    generate_text(1, 60).upper(),
    "you stupid idiot",
    "password=not-a-real-one",
    None,
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    rows = [
        (i, i, text, "ab"[i % 2], f"http://example.org/{i}", [2.0**i, 1.0])
        for i, text in enumerate(TEXTS)
    ]
    schema = "doc_id long, vec_id long, text string, source string, url string, embedding array<float>"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/input")

    def run_command(command, *options, output="output"):
        cli.main([command, f"{tmp_path}/input", f"{tmp_path}/{output}", *options])
        return sorted(
            spark.read.parquet(f"{tmp_path}/{output}").collect(), key=lambda row: row[0]
        )

    return run_command


@pytest.mark.parametrize(
    ("command", "gone"),
    [("drop-copies", {1}), ("drop-near-copies", {1, 2}), ("drop-toxic", {3})],
)
def test_filter_commands_write_retained_rows(run, command, gone):
    assert [(row.doc_id, row.text) for row in run(command)] == [
        row for row in enumerate(TEXTS) if row[0] not in gone
    ]


def test_classifies_urls_using_rules_table(run, spark, tmp_path):
    rules_df = spark.createDataFrame(
        [("allow", "org", "/2")], "verdict string, host string, path string"
    )
    rules_df.write.parquet(f"{tmp_path}/rules")
    classified_rows = run(
        "judge-urls", "--rules", f"{tmp_path}/rules", "--default", "block"
    )
    assert [row.doc_id for row in classified_rows if row.verdict == "allow"] == [2]


def test_secret_rescan_reports_ledger_findings_without_text(run, tmp_path):
    first_scan, second_scan = (
        run("scan-secrets", "--ledger", f"{tmp_path}/ledger", output=name)
        for name in ("one", "two")
    )
    assert first_scan == second_scan and "text" not in first_scan[0].asDict()
    assert [(row.doc_id, *secret) for row in first_scan for secret in row.secrets] == [
        (4, "assign", 0, 23)
    ]


def test_passes_options_to_operators(run, tmp_path):
    assert {
        row.source
        for row in run("mix", "--weights", '{"a": 1}', "--epochs", "9", output="mix")
    } == {"a"}
    assert (
        max(len(row.ids) for row in run("pack", "--capacity", "16", output="packed"))
        == 16 * 4
    )
    assert [
        row.doc_id
        for row in run("remove-repeats", "--min-bytes", "100", output="cut")
        if row.removed
    ] == [0, 1]
    scored_rows = run("score-language", "--held-out", "doc_id = 2", output="scores")
    assert [row.doc_id for row in scored_rows if row.held_out] == [2]
    nearest_neighbours = run(
        "find-neighbours", "--queries", f"{tmp_path}/input", "-k", "1", output="nearest"
    )
    assert [row.vec_id for row in nearest_neighbours] == [1, 0, 1, 2, 3, 4]


def test_does_not_overwrite_existing_table(run):
    with pytest.raises(AnalysisException, match="already exists"):
        run("drop-toxic", output="input")
