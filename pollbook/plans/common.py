"""Shared helpers for the predefined queries."""

import re
from datetime import UTC, datetime, timedelta
from importlib import resources

from pyspark.sql import SparkSession

from pollbook.jobs.workspace import Workspace
from pollbook.session import new_temp_path

# Default timestamp that queries use as the current time.
DEFAULT_AS_OF = datetime(2024, 3, 14, 23, tzinfo=UTC)


class SimulatedFailure(Exception):
    """Raised to abort a job deliberately and exercise its restart logic."""


def daily_run_times(as_of: datetime, days: int) -> list[datetime]:
    """Return ``days`` daily run timestamps in ascending order, ending at ``as_of``."""
    return [as_of - timedelta(days=days_ago) for days_ago in reversed(range(days))]


def create_workspace(spark: SparkSession, folder: str, label: str) -> Workspace:
    """Create a workspace that reads from ``folder`` and writes to a new temporary path on shared storage."""
    return Workspace(spark, folder, new_temp_path(spark, label))


def load_duckdb_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``{{other}}`` placeholder to ``other.sql`` as a subquery."""
    candidates = (
        package / f"{name}.sql"
        for package in resources.files("pollbook.plans").iterdir()
    )
    (sql_file,) = (candidate for candidate in candidates if candidate.is_file())
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"({load_duckdb_sql(match[1])})",
        sql_file.read_text("utf-8"),
    )
