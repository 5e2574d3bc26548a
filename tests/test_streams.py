"""Test that streams produce correct tables under late data, failures and micro-batch replays."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pollbook import schemas
from pollbook.folders import HadoopDirectory
from pollbook.jobs import usage
from pollbook.plans.common import load_duckdb_sql
from pollbook.plans.players.queries import playtime_rollup
from pollbook.plans.rankings.queries import daily_digest
from pollbook.plans.streams.queries import (
    stream_continue_entities,
    stream_continue_ledger,
    stream_rankings,
)
from pollbook.session import new_temp_path
from pollbook.streaming.health import HealthStream
from pollbook.streaming.idle import IdleTargetStream
from pollbook.streaming.replay import replay
from pollbook.streaming.repositories import (
    DetailDocumentStream,
    RankingStream,
    RepositoryStream,
)
from pollbook.streaming.usage import DeltaStream, LedgerStream, LibraryStream
from tests import brute_force
from tests.building import (
    make_arrow_table,
    article,
    at,
    detail,
    make_entity,
    make_fleet_capture,
    game,
    write_input_tables,
    ledger,
    make_library_capture,
    make_instance,
    date_at,
    page,
    make_ranking,
    make_reading,
    readme,
    collect_sorted,
    make_workspace,
)
from tests.comparing import assert_same_rows, connect_duckdb
from tests.test_usage_jobs import assert_ledger_matches_reference


def run_stream_with_replay(
    spark, tmp_path, kind, table, first, second, **initial_tables
):
    """Run a stream over two micro-batches, forcing a replay of the first.

    The first batch fails after its output is written but before Spark commits it to the checkpoint.
    Also assert that no batch leaves a temporary table behind.
    """

    class FailingStream(kind):
        def write_batch(self, batch_df, batch_id):
            super().write_batch(batch_df, batch_id)
            raise InterruptedError("stopped on purpose")

    workspace = make_workspace(
        spark,
        tmp_path,
        **{name: [] for name in kind.inputs} | {table: first},
        **initial_tables,
    )
    temp_dir = HadoopDirectory(spark, new_temp_path(spark, "any").rpartition("/")[0])
    initial_entries = set(temp_dir.children())
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        FailingStream(workspace).start().awaitTermination()
    kind(workspace).start().awaitTermination()
    write_input_tables(tmp_path / "inputs", **{table: second})
    kind(workspace).start().awaitTermination()
    assert set(temp_dir.children()) == initial_entries
    return kind(workspace)


def test_late_page_is_counted_without_overwriting_newer_page(spark, tmp_path):
    newer_page = page(1, at(10, 9), article("acme/two", stars=11))
    late_page = page(2, at(10, 8), article("acme/one"), article("Acme/Two"))
    second = [late_page, newer_page, page(3, at(10, 10))]
    stream = run_stream_with_replay(
        spark, tmp_path, RankingStream, "listing_captures", [newer_page], second
    )
    assert collect_sorted(
        stream.result(), "repository_name", "capture_id", "pages_seen"
    ) == [("acme/two", 1, 2)]
    assert collect_sorted(stream.statistics(), "repository_name", "star_num") == [
        ("Acme/Two", 11),
        ("acme/one", 10),
    ]
    assert stream.sightings.read().count() == 3


def test_ranking_stream_matches_batch_reference_on_sample(spark, sample):
    conn = connect_duckdb(sample(0.01))
    pages = conn.sql("FROM listing_captures").to_arrow_table().to_pylist()
    conn.from_arrow(
        make_arrow_table("observations", brute_force.sightings(pages))
    ).create_view("observations")
    expected = conn.sql(
        f"""
        FROM ({load_duckdb_sql("ranking_facts")}) JOIN (
            SELECT spoken_language, list_language, captured_at::DATE AS list_date,
                   last(capture_id ORDER BY captured_at, capture_id) AS capture_id,
                   count(DISTINCT capture_id) AS pages_seen
            FROM observations GROUP BY ALL) USING (spoken_language, list_language, list_date)"""
    )
    assert_same_rows(stream_rankings(spark, sample(0.01)), expected)
    stream = replay(spark, RankingStream, sample(0.01), deliveries=2)
    assert_same_rows(stream.result(), expected)
    assert_same_rows(
        stream.statistics(), conn.sql(load_duckdb_sql("stream_entity_stats"))
    )


def test_stale_library_does_not_overwrite_newer_empty_library(spark, tmp_path):
    first = [
        make_library_capture(1, 1, at(12)),
        make_library_capture(2, 2, at(11), game(20), game(21)),
    ]
    second = [
        make_library_capture(3, 1, at(11), game(10)),
        make_library_capture(4, 2, at(12), game(22)),
        make_library_capture(5, 2, at(13), game("bad")),
    ]
    stream = run_stream_with_replay(
        spark, tmp_path, LibraryStream, "library_captures", first, second
    )
    assert collect_sorted(stream.result(), "owner_id", "appid") == [(2, "22")]


def test_delta_stream_replay_is_idempotent(spark, tmp_path):
    first = [make_reading(1, "a", at(2), 100, 10), make_reading(1, "a", at(4), 100, 10)]
    second = [
        make_reading(1, "a", at(3), 999, 99, landed_at=at(5)),
        make_reading(1, "a", at(6), 130, 20),
    ]
    stream = run_stream_with_replay(
        spark, tmp_path, DeltaStream, "usage_snapshots", first, second
    )
    assert collect_sorted(stream.result(), "rtime_last_played", "playtime") == [
        (10, 100),
        (20, 30),
    ]


def test_delta_stream_prunes_unaffected_balance_buckets(spark, tmp_path):
    workspace = make_workspace(
        spark,
        tmp_path,
        usage_snapshots=[
            make_reading(owner_id, "a", at(1), 100, 1) for owner_id in range(40)
        ],
    )
    DeltaStream(workspace).start().awaitTermination()
    balance_files = list(
        tmp_path.glob("output/streams/deltas/balances/*/bucket=*/*.parquet")
    )
    for path in balance_files:
        if 7 not in pq.read_table(path)["owner_id"].to_pylist():
            path.write_text("damaged on purpose")
    write_input_tables(
        tmp_path / "inputs", usage_snapshots=[make_reading(7, "a", at(2), 130, 2)]
    )
    DeltaStream(workspace).start().awaitTermination()
    assert len(balance_files) > 4 and collect_sorted(
        DeltaStream(workspace).result().where("playtime < 100"), "playtime"
    ) == [(30,)]


def test_ledger_stream_appends_to_ledger_shared_with_reports_and_batch_jobs(
    spark, tmp_path
):
    first = [make_reading(1, "a", at(2), 90, 9), make_reading(1, "a", at(4), 120, 20)]
    second = [
        make_reading(1, "a", at(3), 110, 15, landed_at=at(5)),
        make_reading(1, "a", at(6), 125, 30),
    ]
    initial_tables = {
        "usage_ledger": ledger((1, "a", at(2), 100, 10)),
        "library_captures": [],
    }
    workspace = run_stream_with_replay(
        spark,
        tmp_path,
        LedgerStream,
        "usage_snapshots",
        first,
        second,
        **initial_tables,
    ).space
    assert collect_sorted(
        playtime_rollup(spark, workspace.output).where("grain = 'day'"), "playtime"
    ) == [(5,), (20,)]
    quarantined_df = workspace.quarantine(
        "readings", schemas.columns(playtime_forever=schemas.LONG)
    )
    assert collect_sorted(quarantined_df) == [(90, "too_late"), (110, "too_late")]
    assert usage.book_usage(workspace, at(7), "after").isEmpty()

    write_input_tables(
        tmp_path / "inputs", usage_snapshots=[make_reading(1, "a", at(8), 126, 40)]
    )
    with pytest.raises(StreamingQueryException, match="Another job"):
        LedgerStream(workspace).start().awaitTermination()


def test_ledger_stream_matches_reference_on_sample(spark, sample):
    readings_sql = """
        FROM usage_snapshots AS s
        WHERE NOT EXISTS (
            FROM usage_ledger WHERE owner_id = s.owner_id AND appid = s.appid AND create_time >= s.captured_at)
        QUALIFY coalesce(captured_at > max(captured_at) OVER (
            PARTITION BY owner_id, appid ORDER BY landed_at, captured_at, pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)"""
    timestamped_sql = f"SELECT *, captured_at AS create_time, captured_at AS update_time FROM ({readings_sql}) ORDER BY captured_at"
    assert_ledger_matches_reference(
        stream_continue_ledger(spark, sample(0.01)),
        connect_duckdb(sample(0.01)),
        timestamped_sql,
    )


def test_repository_stream_upserts_entities_and_counts_late_arriving_days(
    spark, tmp_path
):
    first = [page(1, at(12), article("OLD", stars=12), article("new", language="C"))]
    second = [page(2, at(10), article("old", stars=10), article("New")), *first]
    initial_tables = {
        "entities": [make_entity("Old", ai_summary="kept")],
        "rankings": [make_ranking(12, 5, "replaced")],
    }
    stream = run_stream_with_replay(
        spark,
        tmp_path,
        RepositoryStream,
        "listing_captures",
        first,
        second,
        **initial_tables,
    )
    columns = (
        "repository_name",
        "repo_language",
        "star_num",
        "first_in_trending",
        "in_trending_time",
    )
    assert collect_sorted(stream.result(), *columns) == [
        ("New", "Go", 10, date_at(10), 2),
        ("Old", "Go", 12, date_at(1), 3),
    ]
    assert collect_sorted(
        daily_digest(spark, stream.space.output), "sort_index", "ai_summary"
    ) == [(1, "kept"), (2, None)]


def test_repository_stream_matches_reference_on_sample(spark, sample):
    conn = connect_duckdb(sample(0.01))
    pages = conn.sql("FROM listing_captures").to_arrow_table().to_pylist()
    conn.from_arrow(
        make_arrow_table("observations", brute_force.sightings(pages))
    ).create_view("observations")
    expected = conn.sql(
        f"""
        SELECT e.* EXCLUDE (in_trending_time_compat), coalesce(ranking_rows, 0) AS ranking_rows
        FROM ({load_duckdb_sql("upsert_entities")}) AS e LEFT JOIN (
            SELECT lower(repository_name) AS name_key, count(*) AS ranking_rows
            FROM ({load_duckdb_sql("replace_slices")}) GROUP BY ALL) ON name_key = lower(repository_name)"""
    )
    assert_same_rows(stream_continue_entities(spark, sample(0.01)), expected)


def test_idle_stream_emits_one_action_per_idle_period(spark, tmp_path):
    first = [
        make_fleet_capture(1, 1, at(8), make_instance("m", at(1))),
        make_fleet_capture(2, 1, at(5), make_instance("m", at(1))),
    ]
    second = [
        first[0],
        make_fleet_capture(3, 1, at(6), make_instance("m", at(1))),
        make_fleet_capture(4, 1, at(14), make_instance("m", at(9))),
    ]
    stream = run_stream_with_replay(
        spark, tmp_path, IdleTargetStream, "fleet_captures", first, second
    )
    idle_periods = (
        stream.result()
        .select("stopped_time", "first_due_at", "last_due_at", "polls")
        .toArrow()
        .to_pylist()
    )
    assert sorted(tuple(period.values()) for period in idle_periods) == [
        (at(1), at(6), at(8), 2),
        (at(9), at(14), at(14), 1),
    ]


def test_late_details_join_previously_ingested_readmes(spark, tmp_path):
    detail_time = at(1) + timedelta(seconds=599)
    delays = [-0.000001, 0, 1, 600, 600.000001]
    first = [
        readme(capture_id, "A/b", "", detail_time + timedelta(seconds=delay))
        for capture_id, delay in enumerate(delays)
    ]
    first.append(readme(9, "a/b", "", at(14)))
    second = [detail(10, "a/B", detail_time)] * 2 + [
        detail(11, "a/b", detail_time) | {"http_status": 403},
        first[1],
    ]
    stream = run_stream_with_replay(
        spark, tmp_path, DetailDocumentStream, "repo_captures", first, second
    )
    assert collect_sorted(stream.result(), "detail_id", "readme_id") == [
        (10, 1),
        (10, 2),
        (10, 3),
    ]


def test_late_capture_updates_its_hourly_event_time_window(spark, tmp_path):
    first = [page(1, at(1, 0.1)) | {"http_status": 429}, page(2, at(9))]
    second = [
        first[0],
        page(3, at(1, 0.9)) | {"http_status": None, "landed_at": at(12)},
    ]
    stream = run_stream_with_replay(
        spark, tmp_path, HealthStream, "listing_captures", first, second
    )
    assert [row[2:] for row in collect_sorted(stream.result())] == [
        (2, 1, 1, 1, 1),
        (1, 0, 0, 0, 0),
    ]


def test_stream_with_trigger_interval_ingests_new_files(spark, tmp_path):
    stream = LibraryStream(
        make_workspace(
            spark,
            tmp_path,
            library_captures=[make_library_capture(1, 1, at(1), game(10))],
        )
    )
    query = stream.start(every=timedelta(seconds=0.2))
    try:
        query.processAllAvailable()
        assert query.isActive and collect_sorted(stream.result(), "appid") == [("10",)]
    finally:
        query.stop()
