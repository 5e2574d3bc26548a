"""Check that sink writes are idempotent and that an interrupted write loses no data."""

import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pollbook import schemas
from pollbook.operators.rankings import LIST_KEY
from pollbook.sinks.catalog import ensure_database, ensure_table, insert_by_name
from pollbook.sinks.commits import AppendOnlyTable, VersionedTable
from pollbook.sinks.quarantine import split_rejects
from pollbook.sinks.slices import SlicedTable
from pollbook.sinks.upserts import UpsertTable
from tests.building import date_at, make_ranking, collect_sorted, table

IDS = schemas.columns(id=schemas.LONG)


def refuse(_):
    raise ValueError("refused")


def test_version_is_committed_only_after_write_and_validation_succeed(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), IDS)
    assert not versioned_table.exists() and collect_sorted(versioned_table.read()) == []
    versioned_table.overwrite(spark.range(2))
    with pytest.raises(PySparkException):
        versioned_table.overwrite(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('lost')) AS id")
        )
    with pytest.raises(ValueError, match="refused"):
        versioned_table.overwrite(spark.range(9), check=refuse)
    assert collect_sorted(versioned_table.read()) == [(0,), (1,)]

    versioned_table.overwrite(versioned_table.read().where("id > 0"))
    assert collect_sorted(versioned_table.read()) == [(1,)]
    assert [Path(path).name[:8] for path in versioned_table.superseded()] == [
        "00000001",
        "00000002",
        "00000003",
    ]


def test_append_replaces_only_rows_from_same_run(spark, tmp_path):
    append_table = AppendOnlyTable(spark, str(tmp_path), IDS)
    append_table.append(spark.range(0, 1), "monday")
    append_table.append(spark.range(10, 12), "tuesday")
    append_table.append(spark.range(20, 21), "tuesday")
    assert collect_sorted(append_table.read()) == [(0,), (20,)]
    append_table.rebase(spark.range(5, 6), "folded")
    append_table.append(spark.range(30, 31), "wednesday")
    assert collect_sorted(append_table.read()) == [(5,), (30,)]


@pytest.mark.parametrize("name", ["", "../other", "a b", "base.run"])
def test_append_rejects_unsafe_run_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        AppendOnlyTable(spark, str(tmp_path), IDS).append(spark.range(1), name)


def test_upserts_are_idempotent_across_replays_and_compaction(spark, tmp_path):
    def sum_hits(df):
        return df.groupBy("id").agg(F.sum("hits").alias("hits"))

    counts_table = UpsertTable(
        spark,
        str(tmp_path),
        schemas.columns(id=schemas.LONG, hits=schemas.LONG),
        sum_hits,
        2,
    )
    counts_table.open_with(spark.range(9, 10).withColumn("hits", lit(7).cast("long")))
    for batch_id in (0, 0, 1, 2, 2, 1, 3):
        counts_table.upsert(
            spark.range(batch_id + 1).withColumn("hits", lit(1).cast("long")), batch_id
        )
    assert collect_sorted(counts_table.read()) == [
        (0, 4),
        (1, 3),
        (2, 2),
        (3, 1),
        (9, 7),
    ]
    assert collect_sorted(counts_table.read(spark.range(1, 2))) == [(1, 3)]
    assert [Path(path).name[9:] for path in counts_table.superseded()] == [
        "batches-0-0",
        "batches-0-1",
        "batches-2-2",
    ]


@pytest.fixture
def rankings(spark, tmp_path):
    initial_rows = [
        make_ranking(1, 1, "a"),
        make_ranking(2, 1, "b"),
        make_ranking(2, 2, "c"),
        make_ranking(2, 1, "d", language="go"),
    ]
    sliced_table = SlicedTable(
        spark, str(tmp_path / "rankings"), schemas.RANKINGS, "list_date", LIST_KEY
    )
    sliced_table.create_if_absent(table(spark, "rankings", initial_rows))
    return sliced_table


def test_replace_slices_overwrites_whole_slice_without_rewriting_other_partitions(
    spark, tmp_path, rankings
):
    original_files = set(tmp_path.glob("rankings/list_date=2024-03-01/*"))
    for _ in range(2):
        rankings.replace_slices(
            table(spark, "rankings", [make_ranking(2, 1, "x"), make_ranking(3, 1, "y")])
        )
        rankings.create_if_absent(
            table(spark, "rankings", [make_ranking(2, 1, "ignored")])
        )
        assert collect_sorted(rankings.read(), "repository_name") == [
            ("a",),
            ("d",),
            ("x",),
            ("y",),
        ]
    assert set(tmp_path.glob("rankings/list_date=2024-03-01/*")) == original_files


def test_interrupted_partition_overwrite_preserves_other_slices(
    spark, rankings, monkeypatch
):
    original_overwrite = rankings._overwrite_days

    def overwrite_partially_then_fail(df):
        original_overwrite(df.where("list_language = 'any'"))
        raise ValueError("stopped")

    updates_df = table(spark, "rankings", [make_ranking(2, 1, "x")])
    with monkeypatch.context() as patch, pytest.raises(ValueError, match="stopped"):
        patch.setattr(rankings, "_overwrite_days", overwrite_partially_then_fail)
        rankings.replace_slices(updates_df)
    assert collect_sorted(rankings.read(), "repository_name") == [
        ("a",),
        ("d",),
        ("x",),
    ]
    rankings.replace_slices(updates_df)
    assert collect_sorted(rankings.read(), "repository_name") == [
        ("a",),
        ("d",),
        ("x",),
    ]


def test_date_filter_prunes_other_partitions(tmp_path, rankings):
    for path in tmp_path.glob("rankings/list_date=2024-03-02/*.parquet"):
        path.write_text("damaged on purpose")
    assert collect_sorted(
        rankings.read(col("list_date") == date_at(1), ["repository_name"])
    ) == [("a",)]


def test_rejects_are_quarantined_with_reason(spark, tmp_path):
    validated_df = spark.range(3).withColumn(
        "reject_reason", when(col("id") == 1, "odd")
    )
    for _ in range(2):
        accepted_df, rejected_df = split_rejects(validated_df, str(tmp_path))
        assert (collect_sorted(accepted_df), collect_sorted(rejected_df)) == (
            [(0,), (2,)],
            [(1, "odd")],
        )

    split_rejects(validated_df, str(tmp_path), run="another")
    log_table = AppendOnlyTable(
        spark,
        str(tmp_path),
        schemas.columns(id=schemas.LONG, verdict=schemas.STRING),
        ["verdict"],
    )
    assert collect_sorted(log_table.read().groupBy("verdict").count()) == [
        ("accepted", 4),
        ("quarantine", 2),
    ]


def test_catalog_table_applies_defaults_and_is_not_recreated(spark, tmp_path):
    database = f"test_{uuid.uuid4().hex}"
    schema = schemas.columns(id=schemas.LONG, note=schemas.STRING, n=schemas.INT)
    ensure_database(spark, database, str(tmp_path))
    ensure_table(
        spark, f"{database}.notes", schema, {"note": "it's \\ new"}, partition_by=["id"]
    )
    insert_by_name(spark.range(1), f"{database}.notes")
    ensure_table(spark, f"{database}.notes", IDS, {})
    assert collect_sorted(spark.table(f"{database}.notes"), *schema.names) == [
        (0, "it's \\ new", None)
    ]
