"""Test that Python workers parse pages in small batches, regardless of partition size. All pages are synthetic."""

import pyarrow as pa
import pytest

from pollbook.jobs.daily_repositories import update_repositories
from pollbook.jobs.repositories import load_rankings
from pollbook.plans.ingest import queries
from pollbook.sources import listings
from tests.building import NOW, article, page, collect_sorted, make_workspace

PAGES = 400
SMALL_BATCH_BYTES = 3 << 20


@pytest.fixture
def space(spark, tmp_path):
    pages = [page(i, NOW, article(f"a/{i}"), " " * 50_000) for i in range(PAGES)]
    empty_tables = dict.fromkeys(
        ("repo_captures", "library_captures", "fleet_captures"), []
    )
    return make_workspace(
        spark, tmp_path, listing_captures=[*pages, page(PAGES, NOW)], **empty_tables
    )


@pytest.fixture
def largest_batch(tmp_path, monkeypatch):
    size_log = tmp_path / "batches.txt"
    original_parse = listings._raw_entries

    def parse_and_log_size(pages: pa.Array) -> pa.Array:
        with open(size_log, "a") as log:
            log.write(f"{pages.nbytes}\n")
        return original_parse(pages)

    monkeypatch.setattr(listings, "_raw_entries", parse_and_log_size)
    return lambda: max(map(int, size_log.read_text().split()))


def test_load_rankings_parses_in_small_batches(space, largest_batch):
    assert collect_sorted(load_rankings(space, "run"), "repository_name") == [
        (f"a/{PAGES - 1}",)
    ]
    assert space.entities.read().count() == PAGES
    assert largest_batch() < SMALL_BATCH_BYTES


def test_extract_listing_parses_in_small_batches(spark, space, largest_batch):
    assert queries.extract_listing(spark, space.inputs).count() == PAGES
    assert largest_batch() < SMALL_BATCH_BYTES


def test_update_repositories_parses_in_small_batches(space, largest_batch):
    assert (
        update_repositories(space, NOW, "https://api.forge.example/repos/").count()
        == PAGES
    )
    assert largest_batch() < SMALL_BATCH_BYTES


def test_health_reports_parse_in_small_batches(spark, space, largest_batch):
    summary = queries.reject_summary(spark, space.inputs)
    assert collect_sorted(summary, "source", "reject_reason", "share") == [
        ("listing", "no_entries", 1 / (PAGES + 1))
    ]
    assert collect_sorted(
        queries.failing_polls(spark, space.inputs), "request_key", "failures"
    ) == [("any/any", 1)]
    assert largest_batch() < SMALL_BATCH_BYTES
