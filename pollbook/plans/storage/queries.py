"""Create, replace, export and validate stored tables."""

import uuid
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pollbook import schemas
from pollbook.functions.clock import timestamp_lit
from pollbook.functions.text import name_key
from pollbook.jobs.workspace import read_current_table
from pollbook.operators import quality, rankings
from pollbook.plans.common import DEFAULT_AS_OF, create_workspace
from pollbook.session import materialize, run_concurrently
from pollbook.sources.tables import read_database_table

_TOP_RANKING_COLUMNS = (*rankings.SLICE_KEY, "sort_index", "repository_name")


def scan_stored_rankings(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2024, 2, 26),
    end_date: date = date(2024, 3, 3),
    max_rank: int = 10,
    columns: tuple[str, ...] = _TOP_RANKING_COLUMNS,
) -> DataFrame:
    """Write the rankings partitioned by day, then read the top ranks for a date range using partition pruning."""
    workspace = create_workspace(spark, folder, "scan")
    workspace.rankings.create_if_absent(workspace.read("rankings"))
    predicate = col("list_date").between(start_date, end_date) & (
        col("sort_index") <= max_rank
    )
    return workspace.rankings.read(predicate, columns)


def replace_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the re-polled slices twice to exercise idempotency, and return the stored rankings."""
    workspace = create_workspace(spark, folder, "slices")
    table = workspace.rankings
    facts, _ = run_concurrently(
        spark,
        lambda: materialize(
            rankings.ranking_facts(workspace.read("observations")), "slices"
        ),
        lambda: table.create_if_absent(workspace.read("rankings")),
    )
    table.replace_slices(facts)
    table.replace_slices(facts)
    return table.read()


def conform_snapshots(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Conform distinct snapshot rows to a schema with 32-bit counters, reporting the columns that violate it."""
    downcast_types = {
        name: schemas.INT if dtype == schemas.LONG else dtype
        for name, dtype in schemas.GAME_COLUMNS.items()
    }
    schema = schemas.columns(
        owner_id=schemas.LONG,
        captured_at=schemas.TIMESTAMP,
        pos=schemas.INT,
        **downcast_types,
        create_time=schemas.TIMESTAMP
    )
    df = (
        read_current_table(spark, folder, "usage_snapshots")
        .drop("landed_at")
        .distinct()
    )
    return quality.conform_to_schema(
        df, schema, {"create_time": timestamp_lit(as_of)}, schemas.GAME_MAX_LENGTHS
    )


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate or null values in each table's expected unique keys."""
    checks = {
        "ranking_rank": ("rankings", [*rankings.SLICE_KEY, "sort_index"]),
        "ranking_name": ("rankings", [*rankings.SLICE_KEY, name_key()]),
        "entity_name": ("entities", [name_key()]),
        "snapshot_game": ("usage_snapshots", ["owner_id", "captured_at", "appid"]),
        "ledger_id": ("usage_ledger", ["ledger_id"]),
        "ledger_run": ("usage_ledger", ["owner_id", "create_time", "appid"]),
        "instance": ("instance_states", ["account_id", "captured_at", "instance_uuid"]),
    }
    violations = (
        quality.find_key_violations(
            read_current_table(spark, folder, table), key
        ).select(lit(name).alias("check_name"), "*")
        for name, (table, key) in checks.items()
    )
    return reduce(DataFrame.unionByName, violations)
