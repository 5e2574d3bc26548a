"""Test that incremental jobs apply each response exactly once, despite late arrivals and interrupted runs."""

from datetime import timedelta
from itertools import permutations

import pyarrow as pa
import pytest

from pollbook import schemas
from pollbook.chat_models import dry_run_model
from pollbook.jobs import usage
from pollbook.jobs.books import LedgerStore
from pollbook.jobs.daily_repositories import update_repositories
from pollbook.jobs.intake import IngestionTracker
from pollbook.jobs.repositories import enrich, load_enrich_and_summarize, load_rankings
from pollbook.jobs.workspace import Workspace
from pollbook.plans.common import load_duckdb_sql
from pollbook.plans.enrichment.queries import incremental_repository_job
from pollbook.plans.usage.queries import incremental_usage_job
from tests import brute_force
from tests.building import (
    NOW,
    make_arrow_table,
    article,
    at,
    completion,
    detail,
    make_entity,
    game,
    write_input_tables,
    ledger,
    make_library_capture,
    date_at,
    page,
    readme,
    collect_sorted,
    make_workspace,
)
from tests.comparing import assert_same_rows, connect_duckdb
from tests.test_usage_jobs import assert_ledger_matches_reference

IDS = schemas.columns(capture_id=schemas.LONG)
DAYS = [NOW - timedelta(days=days_ago) for days_ago in (2, 1, 0)]


def landing(row, landed_at):
    return row | {"landed_at": landed_at}


def stop(*_, **__):
    raise InterruptedError


@pytest.mark.parametrize("jobs", list(permutations(["book", "catch up"])))
def test_batch_and_catch_up_jobs_converge_to_latest_counter_in_any_order(
    spark, tmp_path, jobs
):
    captures = [
        make_library_capture(1, 1, at(12), game(7, 110, 12)),
        make_library_capture(2, 1, at(13), game(7, 150, 13)),
    ]
    workspace = make_workspace(
        spark,
        tmp_path,
        library_captures=captures,
        usage_ledger=ledger((1, "7", at(1), 100, 10)),
    )
    for run_number, job in enumerate([*jobs, jobs[0]]):
        if job == "book":
            usage.book_usage(workspace, NOW, str(run_number))
        else:
            usage.catch_up(workspace)
        assert collect_sorted(workspace.ledger.read().groupBy().sum("playtime")) == [
            (150,)
        ]


def test_catch_up_loads_late_owner_and_quarantines_superseded_capture(spark, tmp_path):
    workspace = make_workspace(
        spark,
        tmp_path,
        library_captures=[make_library_capture(1, 1, at(13), game(7, 150, 13))],
    )
    usage.catch_up(workspace)
    late_captures = [
        make_library_capture(2, 1, at(12), game(7, 110, 12)),
        make_library_capture(3, 2, at(13), game(7, 5, 1)),
    ]
    write_input_tables(tmp_path / "inputs", library_captures=late_captures)
    assert collect_sorted(
        usage.catch_up(workspace), "owner_id", "run_date", "playtime"
    ) == [(1, date_at(13), 150), (2, date_at(13), 5)]
    assert collect_sorted(workspace.quarantine("overtaken", IDS)) == [(2, "overtaken")]


def test_extreme_ids_and_counters_do_not_fail_run(spark, tmp_path):
    ledger_rows = [
        row | {"ledger_id": 2**63 - 1} for row in ledger((1, "7", at(1), 100, 10))
    ]
    captures = [make_library_capture(1, 1, NOW, game(7, -(2**63), 11), game(8, 5, 1))]
    workspace = make_workspace(
        spark, tmp_path, library_captures=captures, usage_ledger=ledger_rows
    )
    assert collect_sorted(
        usage.book_usage(workspace, NOW, "run"), "appid", "playtime"
    ) == [("8", 5)]
    rejects = workspace.quarantine(
        "readings", schemas.columns(appid=schemas.STRING, playtime_forever=schemas.LONG)
    )
    assert collect_sorted(rejects) == [("7", -(2**63), "overflow")]


def test_new_usage_is_recorded_exactly_once_across_interruption_and_compaction(
    spark, tmp_path, monkeypatch
):
    captures = [
        make_library_capture(1, 1, at(12), game(7, 110, 5)),
        make_library_capture(2, 2, at(12)),
        make_library_capture(3, 3, at(12), game("bad")),
        landing(make_library_capture(4, 2, at(11), game(8, 9, 9)), at(13)),
        landing(make_library_capture(5, 4, at(2), game(9, 30, 3)), at(13)),
        make_library_capture(6, 4, at(14), game(9, 45, 4)),
    ]
    workspace = make_workspace(
        spark,
        tmp_path,
        library_captures=captures * 2,
        usage_ledger=ledger((1, "7", at(1), 100, 10)),
    )
    assert collect_sorted(
        usage.book_new_usage(workspace, DAYS[0]), "owner_id", "playtime", "capture_id"
    ) == [(1, 10, 1)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LedgerStore, "append", stop)
        usage.book_new_usage(workspace, DAYS[1])
    usage.compact(workspace, NOW)
    for _ in range(2):
        assert collect_sorted(
            usage.book_new_usage(workspace, DAYS[2]),
            "owner_id",
            "playtime",
            "capture_id",
        ) == [(4, 15, 6)]
    assert usage.book_new_usage(workspace, at(20)).isEmpty()
    assert collect_sorted(workspace.ledger.read(), "owner_id", "playtime") == [
        (1, 110),
        (4, 15),
        (4, 30),
    ]
    assert collect_sorted(
        workspace.snapshot.read(), "owner_id", "playtime_forever"
    ) == [(1, 110), (4, 45)]
    assert collect_sorted(workspace.quarantine("owned", IDS)) == [(3, "wrong_type")]
    assert collect_sorted(workspace.quarantine("overtaken", IDS)) == [(4, "overtaken")]
    with pytest.raises(ValueError, match="later"):
        usage.book_new_usage(workspace, at(19))


def test_incremental_usage_job_matches_reference_on_sample(spark, sample):
    conn, readings, processed_keys = connect_duckdb(sample(0.01)), [], set()
    captures = conn.sql("FROM library_captures").to_arrow_table().to_pylist()
    for now in DAYS:
        available_captures = make_arrow_table(
            "library_captures", [row for row in captures if row["landed_at"] <= now]
        )
        conn.from_arrow(available_captures).create_view("library_captures")
        snapshot = conn.sql(
            f"""
            SELECT *, TIMESTAMPTZ '{now}' AS create_time, create_time AS update_time
            FROM ({load_duckdb_sql("library_snapshot_job")}) LEFT JOIN (
                SELECT owner_id, captured_at, max(capture_id) AS capture_id
                FROM ({load_duckdb_sql("accepted_libraries")}) GROUP BY ALL) USING (owner_id, captured_at)
            QUALIFY row_number() OVER (PARTITION BY owner_id, appid ORDER BY pos) = 1"""
        ).to_arrow_table()
        readings += [
            row
            for row in snapshot.to_pylist()
            if (row["owner_id"], row["capture_id"]) not in processed_keys
        ]
        processed_keys = {(row["owner_id"], row["capture_id"]) for row in readings}
    conn.register("due", pa.Table.from_pylist(readings, snapshot.schema))
    assert_ledger_matches_reference(
        incremental_usage_job(spark, sample(0.01)),
        conn,
        "FROM due ORDER BY create_time",
    )


def test_stale_repository_stays_queued_until_new_response_arrives(
    spark, tmp_path, monkeypatch
):
    pages = [
        page(1, at(2), article("a/b", stars=20)),
        page(2, at(2, 1)),
        page(3, at(27, 9), article("a/b", stars=5000)),
        landing(page(4, at(27, 8), article("late/page")), at(28)),
        landing(page(5, at(1), article("A/B", stars=1)), at(28)),
        page(6, at(28), article("a/b", stars=5001)),
    ]
    responses = [
        detail(1, "a/b", at(2), stargazers_count=10),
        readme(2, "a/b", "old", at(2)),
        completion(3, "a/b", "summary") | {"captured_at": at(2), "landed_at": at(2)},
        landing(readme(4, "a/b", "older", at(1)), at(27)),
        detail(5, "a/b", at(27), stargazers_count=6000),
        landing(readme(6, "a/b", "new", at(27)), at(28)),
    ]
    workspace = make_workspace(
        spark, tmp_path, listing_captures=pages * 2, repo_captures=responses * 2
    )

    def run_job(day):
        entities = update_repositories(workspace, at(day, 23), "").where(
            "repository_name = 'a/b'"
        )
        pending_requests = workspace.versions(
            "detail_requests", schemas.columns(url=schemas.STRING)
        ).read()
        columns = (
            "star_num",
            "readme",
            "first_in_trending",
            "in_trending_time",
            "refreshes",
        )
        return *collect_sorted(entities, *columns)[0], ("a/b",) in collect_sorted(
            pending_requests
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IngestionTracker, "finish", stop)
        run_job(2)
    assert run_job(27) == (5000, "old", date_at(2), 2, 1, True)
    assert run_job(28) == run_job(28) == (6000, "new", date_at(1), 4, 2, False)
    assert collect_sorted(workspace.rankings.read(), "repo_star") == [
        (1,),
        (20,),
        (5000,),
        (5001,),
    ]
    assert collect_sorted(workspace.quarantine("listing", IDS)) == [(2, "no_entries")]
    assert collect_sorted(workspace.quarantine("outdated", IDS)) == [(4, "outdated")]
    before = collect_sorted(workspace.entities.read())
    assert (
        collect_sorted(update_repositories(workspace, at(29), "").drop("refreshes"))
        == before
    )


def test_incremental_repository_job_matches_reference_on_sample(spark, sample):
    conn = connect_duckdb(sample(0.01))

    def run_sql(statement, **tables):
        for name, rows in tables.items():
            conn.from_arrow(make_arrow_table(name, rows)).create_view(name)
        return conn.sql(statement).to_arrow_table().to_pylist()

    def get_key(row):
        return row["repository_name"].lower()

    initial_entities = run_sql("FROM entities")
    all_captures = run_sql("FROM repo_captures")
    observations = brute_force.sightings(run_sql("FROM listing_captures"))
    cutoffs = {get_key(row): row["last_flush_time"] or 0 for row in initial_entities}
    entities, pending, refreshes = initial_entities, [], []
    for previous, now in zip([at(-99), *DAYS], DAYS, strict=False):

        def render_sql(name, now=now):
            offset_secs = int((NOW - now).total_seconds())
            return (
                load_duckdb_sql(name)
                .replace("1710457200", str(1710457200 - offset_secs))
                .replace("2024-03-14", f"{now:%F}")
            )

        seen = [row for row in observations if row["landed_at"] <= now]
        full_load = {
            get_key(row): row
            for row in run_sql(
                render_sql("upsert_entities"),
                entities=initial_entities,
                observations=seen,
            )
        }
        new_observations = [row for row in seen if row["landed_at"] > previous]
        entities = [
            row
            | {
                column: full_load[get_key(row)][column]
                for column in ("first_in_trending", "in_trending_time")
            }
            for row in run_sql(
                render_sql("upsert_entities"),
                entities=entities,
                observations=new_observations,
            )
        ]
        captures = pending + [
            row for row in all_captures if previous < row["landed_at"] <= now
        ]
        captures = [
            row
            for row in captures
            if row["captured_at"].timestamp() >= cutoffs.get(get_key(row), 0)
        ]
        stale_keys = set(
            map(
                get_key,
                run_sql(
                    render_sql("refresh_candidates"),
                    entities=entities,
                    repo_captures=captures,
                ),
            )
        )
        refreshed_keys = stale_keys & {
            row["name_key"] for row in run_sql(render_sql("attach_documents"))
        }
        sorted_captures = sorted(
            captures, key=lambda row: (row["captured_at"], row["capture_id"])
        )
        for key, row in {
            get_key(row): row for row in sorted_captures if row["endpoint"] == "detail"
        }.items():
            if (
                key in refreshed_keys
                or key in stale_keys
                and row["http_status"] in (404, 410)
            ):
                cutoffs[key] = row["captured_at"].timestamp()
                stale_keys.remove(key)
        entities, pending = run_sql(render_sql("enrichment_job")), [
            row for row in captures if get_key(row) in stale_keys
        ]
        refreshes += refreshed_keys
    refresh_counts = pa.array(
        [refreshes.count(get_key(row)) for row in entities], pa.int32()
    )
    expected = make_arrow_table("entities", entities).append_column(
        "refreshes", refresh_counts
    )
    assert_same_rows(incremental_repository_job(spark, sample(0.01)), expected)


def test_later_refresh_does_not_reapply_old_response(spark, tmp_path):
    responses = [
        detail(1, "a/b", at(2), stargazers_count=10),
        readme(2, "a/b", "text", at(2)),
    ]
    pages = [page(1, at(27), article("a/b", stars=5000))]
    workspace = make_workspace(
        spark,
        tmp_path,
        entities=[make_entity("a/b")],
        repo_captures=responses,
        listing_captures=pages,
    )
    enrich(workspace, at(2), "first")
    load_rankings(workspace, "second")
    assert collect_sorted(
        enrich(workspace, at(27), "second"), "star_num", "last_flush_time"
    ) == [(5000, at(2).timestamp())]


def test_run_with_narrower_date_range_preserves_earlier_rejects(spark, tmp_path):
    workspace = make_workspace(
        spark, tmp_path, listing_captures=[page(1, at(1)), page(2, at(5))]
    )
    load_rankings(workspace, "first")
    load_rankings(
        Workspace(spark, workspace.inputs, workspace.output, since=date_at(6)), "second"
    )
    assert collect_sorted(workspace.quarantine("listing", IDS), "capture_id") == [
        (1,),
        (2,),
    ]


def test_scheduled_run_calls_model_once_per_new_readme(spark, tmp_path):
    call_log = tmp_path / "calls.txt"

    def logging_model(request):
        with open(call_log, "a") as log:
            log.write("call\n")
        return dry_run_model(request)

    readmes = {"new": "fresh", "blank": "fresh", "empty": "", "done": "fresh"}
    responses = [completion(0, "new", "landed")]
    for capture_id, (name, text) in enumerate(readmes.items(), start=1):
        responses += [detail(capture_id, name), readme(-capture_id, name, text)]
    entities = [
        make_entity("blank", ai_summary=""),
        make_entity("empty"),
        make_entity("done", ai_summary="kept"),
    ]
    entities.append(make_entity("old", readme="y"))
    pages = [page(1, NOW, article("new"))]
    workspace = make_workspace(
        spark,
        tmp_path,
        entities=entities,
        repo_captures=responses,
        listing_captures=pages,
    )
    with pytest.raises(InterruptedError):
        load_enrich_and_summarize(workspace, NOW, "run", logging_model, after_wave=stop)
    for _ in range(2):
        result = load_enrich_and_summarize(workspace, NOW, "run", logging_model)
        assert collect_sorted(
            result.selectExpr(
                "repository_name", "readme", "outcome", "length(ai_summary) AS size"
            )
        ) == [
            ("blank", "fresh", "generated", 64),
            ("done", "fresh", "skipped", 4),
            ("empty", "", "failed", None),
            ("new", "fresh", "generated", 64),
            ("old", "y", "skipped", None),
        ]
    assert len(call_log.read_text().split()) == 3 + 1
