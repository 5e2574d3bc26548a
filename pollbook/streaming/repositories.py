"""Streaming jobs for repositories: rankings, lifetime statistics and joined detail and readme responses."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    lit,
    make_dt_interval,
    max_by,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from pollbook.functions.text import name_key
from pollbook.operators import rankings
from pollbook.operators.latest import CAPTURE_ORDER
from pollbook.schemas import (
    DATE,
    ENTITIES,
    TIMESTAMP,
    INT,
    LONG,
    RANKINGS,
    STRING,
    columns,
)
from pollbook.session import materialize, run_concurrently
from pollbook.sinks.commits import AppendOnlyTable, VersionedTable
from pollbook.sinks.upserts import UpsertTable
from pollbook.sources.captures import deduplicate_captures
from pollbook.sources.listings import ARROW_BATCH_SETTINGS, extract_listing, parse_pages
from pollbook.streaming.stream import StreamingJob, batch_name

MAX_README_DELAY = timedelta(minutes=10)

_PAGE_COLUMNS = {
    "capture_id": LONG,
    "spoken_language": STRING,
    "list_language": STRING,
    "captured_at": TIMESTAMP,
}
_ENTRY_COLUMNS = {
    "sort_index": INT,
    "repository_name": STRING,
    "repo_language": STRING,
    "repo_star": LONG,
    "repo_fork": LONG,
    "repo_star_today": LONG,
}
_OBSERVATION_ORDER_COLUMNS = {
    "captured_at": TIMESTAMP,
    "capture_id": LONG,
    "sort_index": INT,
}

_OBSERVATIONS_SCHEMA = columns(**_PAGE_COLUMNS, **_ENTRY_COLUMNS)
_SLICES_SCHEMA = columns(
    **_PAGE_COLUMNS,
    list_date=DATE,
    entries=ArrayType(columns(**_ENTRY_COLUMNS)),
    pages_seen=LONG,
)
_SUMMARIES_SCHEMA = columns(
    name_key=STRING,
    first=columns(
        **_OBSERVATION_ORDER_COLUMNS, repository_name=STRING, repo_language=STRING
    ),
    last=columns(**_OBSERVATION_ORDER_COLUMNS, repo_star=LONG, repo_fork=LONG),
    best_rank=INT,
    days=ArrayType(DATE),
)
_ENTITY_STATS_SCHEMA = StructType([ENTITIES[name] for name in rankings.STATS_COLUMNS])
_PAIRS_SCHEMA = columns(
    detail_id=LONG,
    readme_id=LONG,
    name_key=STRING,
    detail_at=TIMESTAMP,
    readme_at=TIMESTAMP,
)


def _get_latest_pages(pages: DataFrame) -> DataFrame:
    latest_page = max_by(struct(*CAPTURE_ORDER, "entries"), struct(*CAPTURE_ORDER))
    slices_df = pages.groupBy(rankings.SLICE_KEY).agg(
        latest_page.alias("page"), F.sum("pages_seen").alias("pages_seen")
    )
    return slices_df.select(*rankings.SLICE_KEY, "page.*", "pages_seen")


class RankingStream(StreamingJob):
    """Incrementally update rankings and per-repository statistics from ingested listing pages.

    A late-arriving page never overwrites a newer page in the same slice, but its entries still count as observations.
    """

    name = "rankings"
    inputs = ("listing_captures",)

    @property
    def sightings(self) -> AppendOnlyTable:
        """The append-only observations table, with one row per entry of each valid page."""
        return self._journal("sightings", _OBSERVATIONS_SCHEMA)

    @property
    def _slices(self) -> UpsertTable:
        return self._upsert_table("slices", _SLICES_SCHEMA, _get_latest_pages)

    @property
    def _repositories(self) -> UpsertTable:
        return self._upsert_table(
            "repositories", _SUMMARIES_SCHEMA, rankings.merge_summaries
        )

    def _settings(self) -> dict[str, str]:
        return ARROW_BATCH_SETTINGS

    def transform(self, listing_captures: DataFrame) -> DataFrame:
        return parse_pages(listing_captures)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._fold(self._accept(batch_df, batch_id), batch_id)

    def _fold(self, pages: DataFrame, batch_id: int) -> None:
        observations_df = extract_listing(pages)
        dated_pages_df = rankings.with_list_date(pages).withColumn("pages_seen", lit(1))
        run_concurrently(
            pages.sparkSession,
            lambda: self.sightings.append(observations_df, batch_name(batch_id)),
            lambda: self._slices.upsert(_get_latest_pages(dated_pages_df), batch_id),
            lambda: self._repositories.upsert(
                rankings.summarize_observations(observations_df), batch_id
            ),
        )

    def result(self) -> DataFrame:
        entries_df = self._slices.read().select("*", inline("entries"))
        return entries_df.select(*RANKINGS.names, "capture_id", "pages_seen")

    def statistics(self) -> DataFrame:
        """Return the lifetime statistics for each repository."""
        return rankings.summaries_to_entities(self._repositories.read())


class RepositoryStream(RankingStream):
    """Apply ingested listing pages to the rankings and entities tables shared with batch jobs and reports.

    Each observed repository's statistics are recomputed by merging its baseline with all observations so far, so
    updates are idempotent and independent of arrival order. Detail and summary columns are left unchanged.
    """

    name = "repositories"
    continues = ("rankings", "entities")

    def _fold(self, pages: DataFrame, batch_id: int) -> None:
        super()._fold(pages, batch_id)
        run_concurrently(
            pages.sparkSession,
            lambda: self._replace_slices(pages),
            lambda: self._upsert_entities(
                extract_listing(pages).select(name_key()).distinct(), batch_id
            ),
        )

    def _replace_slices(self, pages: DataFrame) -> None:
        affected_slices_df = self._slices.read(
            rankings.with_list_date(pages).select(rankings.SLICE_KEY).distinct()
        )
        self.space.rankings.create_if_absent(self.space.initial("rankings"))
        self.space.rankings.replace_slices(
            materialize(
                rankings.build_rankings_from_pages(affected_slices_df), "slices"
            )
        )

    def _upsert_entities(self, observed_keys_df: DataFrame, batch_id: int) -> None:
        current_df = self.space.current_entities()
        baseline_table = VersionedTable(
            self.space.spark, self._path("starting_statistics"), _ENTITY_STATS_SCHEMA
        )
        baseline_df = (
            baseline_table.read()
            if baseline_table.exists()
            else baseline_table.overwrite(current_df)
        )
        matched_df = baseline_df.join(
            observed_keys_df, name_key() == col("name_key"), "left_semi"
        )
        merged_df = rankings.upsert_summaries(
            matched_df, self._repositories.read(observed_keys_df)
        )
        new_stats = col("_new")
        update_exprs = {
            name: when(new_stats.isNull(), col(name)).otherwise(new_stats[name])
            for name in _ENTITY_STATS_SCHEMA.names
        }
        updates_df = merged_df.select(name_key(), struct("*").alias("_new"))
        entities_df = (
            current_df.select("*", name_key())
            .join(updates_df, "name_key", "full")
            .withColumns(update_exprs)
        )
        self.space.write_entities(entities_df, f"stream-{batch_name(batch_id)}")

    def result(self) -> DataFrame:
        return self.space.current_entities()


class EntityStatsStream(StreamingJob):
    """Incrementally update per-repository lifetime statistics from parsed observations, with no lateness limit."""

    name = "entity-stats"
    inputs = ("observations",)

    @property
    def _repositories(self) -> UpsertTable:
        return self._upsert_table(
            "repositories", _SUMMARIES_SCHEMA, rankings.merge_summaries
        )

    def transform(self, observations: DataFrame) -> DataFrame:
        return observations.drop(*rankings.LIST_KEY, "landed_at", "repo_star_today")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._repositories.upsert(rankings.summarize_observations(batch_df), batch_id)

    def result(self) -> DataFrame:
        return rankings.summaries_to_entities(self._repositories.read())


class DetailDocumentStream(StreamingJob):
    """Join each detail response to readme responses captured up to ``MAX_README_DELAY`` later, in any arrival order.

    The join key includes a time bucket as wide as the maximum delay. This reduces state skew for frequently
    requested repositories, and a readme is only compared with details from the same or the previous bucket.
    """

    name = "detail-documents"
    inputs = ("repo_captures",)

    def transform(self, repo_captures: DataFrame) -> DataFrame:
        def get_responses(endpoint: str) -> DataFrame:
            successful_df = repo_captures.where(
                (col("endpoint") == endpoint) & (col("http_status") == 200)
            )
            deduplicated_df = deduplicate_captures(
                successful_df.select("capture_id", name_key(), "captured_at")
            )
            return deduplicated_df.toDF(f"{endpoint}_id", "name_key", f"{endpoint}_at")

        def time_bucket(timestamp_col: str) -> Column:
            return floor(unix_seconds(timestamp_col) / MAX_README_DELAY.total_seconds())

        details_df = get_responses("detail").withColumn(
            "slot",
            explode(array(time_bucket("detail_at"), time_bucket("detail_at") + 1)),
        )
        readmes_df = get_responses("readme").withColumn(
            "slot", time_bucket("readme_at")
        )
        max_delay = make_dt_interval(secs=lit(MAX_README_DELAY.seconds))
        is_within_delay = col("readme_at").between(
            col("detail_at"), col("detail_at") + max_delay
        )
        return details_df.join(readmes_df, ["name_key", "slot"]).where(is_within_delay)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._journal("pairs", _PAIRS_SCHEMA).append(batch_df, batch_name(batch_id))

    def result(self) -> DataFrame:
        return self._journal("pairs", _PAIRS_SCHEMA).read()
