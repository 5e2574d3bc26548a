"""Builders for small input tables. All names, numbers and responses are synthetic test data."""

import base64
import json
import uuid
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pollbook import schemas
from pollbook.jobs.workspace import Workspace

NOW = datetime(2024, 3, 14, 23, tzinfo=UTC)
NOW_EPOCH = 1_710_457_200


def at(day: int, hour: float = 0) -> datetime:
    """Return a UTC timestamp in March 2024. Days below 1 fall in February or January."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(days=day - 1, hours=hour)


def date_at(day: int) -> date:
    return at(day).date()


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schemas.INPUT_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), schemas.INPUT_SCHEMAS[name]
    )


def write_input_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet file with the given rows to each named table in ``data_dir``."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            data_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def make_workspace(spark: SparkSession, root: Path, **tables: list[dict]) -> Workspace:
    return Workspace(
        spark, write_input_tables(root / "inputs", **tables), str(root / "output")
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_capture(
    capture_id: int,
    body: object,
    timestamp: datetime = NOW,
    status: int | None = 200,
    **request_fields,
) -> dict:
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    time_fields = {"captured_at": timestamp, "landed_at": timestamp}
    return {
        "capture_id": capture_id,
        **time_fields,
        "http_status": status,
        "body": body_text,
        **request_fields,
    }


def article(
    name: str,
    stars: object = 10,
    forks: object = 2,
    gain: str = "3 stars today",
    language="Go",
) -> str:
    return (
        f'<article class="Box-row"><h2><a href="/{name}">{name}</a></h2>'
        f'<span itemprop="programmingLanguage">{language}</span>'
        f'<a class="Link Link--muted">{stars}</a><a class="Link Link--muted">{forks}</a>'
        f'<span class="float-sm-right">{gain}</span></article>'
    )


def page(
    capture_id: int, timestamp: datetime, *articles: str, list_language: str = "any"
) -> dict:
    body = f"<html><body>{''.join(articles)}</body></html>"
    return make_capture(
        capture_id, body, timestamp, spoken_language="any", list_language=list_language
    )


def make_ranking(
    day: int,
    rank: int,
    name: str,
    stars: int = 10,
    language: str = "any",
    spoken: str = "any",
) -> dict:
    return dict(
        zip(
            schemas.RANKINGS.names,
            (spoken, language, date_at(day), rank, name, stars, 1),
            strict=True,
        )
    )


def make_entity(name: str, **overrides) -> dict:
    trending_stats = {
        "first_in_trending": date_at(1),
        "last_in_trending": date_at(1),
        "top_in_trending": 9,
        "in_trending_time": 1,
    }
    return {
        "repository_name": name,
        "repo_language": "Go",
        **trending_stats,
        **overrides,
    }


def detail(capture_id: int, name: str, timestamp: datetime = NOW, **overrides) -> dict:
    body = {
        "pushed_at": "2024-01-02T00:00:00Z",
        "created_at": "2024-01-01T00:00:00Z",
        **overrides,
    }
    return make_capture(
        capture_id, body, timestamp, endpoint="detail", repository_name=name
    )


def readme(capture_id: int, name: str, text: str, timestamp: datetime = NOW) -> dict:
    body = {"content": base64.encodebytes(text.encode()).decode()}
    return make_capture(
        capture_id, body, timestamp, endpoint="readme", repository_name=name
    )


def completion(capture_id: int, name: str, content: object) -> dict:
    body = {"choices": [{"message": {"content": content}}]}
    return make_capture(capture_id, body, endpoint="completion", repository_name=name)


def game(
    appid: object, minutes: object = 0, last_played: int | None = 0, **overrides
) -> dict:
    platform_playtimes = {
        "playtime_windows_forever": minutes,
        "playtime_mac_forever": 0,
        "playtime_linux_forever": 0,
    }
    counters = {
        "playtime_forever": minutes,
        **platform_playtimes,
        "rtime_last_played": last_played,
    }
    return {
        "appid": appid,
        "name": f"Game {appid}",
        "img_icon_url": "",
        **counters,
        **overrides,
    }


def make_library_capture(
    capture_id: int, owner_id: int, timestamp: datetime, *games: object
) -> dict:
    return make_capture(
        capture_id,
        {"response": {"games": games}},
        timestamp,
        endpoint="owned",
        owner_id=owner_id,
    )


def make_reading(
    owner_id: int,
    appid: str | None,
    timestamp: datetime,
    minutes: int | None,
    last_played: int | None,
    **overrides,
) -> dict:
    poll_fields = {
        "owner_id": owner_id,
        "captured_at": timestamp,
        "landed_at": timestamp,
        "pos": 0,
    }
    return {
        **poll_fields,
        "appid": appid,
        "playtime_forever": minutes,
        "rtime_last_played": last_played,
        **overrides,
    }


def ledger(*rows: tuple) -> list[dict]:
    """Build ledger rows from ``(owner_id, appid, create_time, playtime[, rtime_last_played[, game_name]])`` tuples."""
    column_names = (
        "owner_id",
        "appid",
        "create_time",
        "playtime",
        "rtime_last_played",
        "game_name",
    )
    return [
        {
            "ledger_id": ledger_id,
            "update_time": row[2],
            **dict(zip(column_names, row, strict=False)),
        }
        for ledger_id, row in enumerate(rows, start=1)
    ]


def make_instance(
    name: object,
    stopped_at: datetime | str,
    status: object = "shutdown",
    valid: object = True,
) -> dict:
    stopped_at_text = (
        stopped_at if isinstance(stopped_at, str) else stopped_at.isoformat()
    )
    return {
        "uuid": name,
        "status": status,
        "stopped_at": {"Time": stopped_at_text, "Valid": valid},
    }


def make_fleet_capture(
    capture_id: int, account_id: int, timestamp: datetime, *instances: object
) -> dict:
    body = {"code": "Success", "data": {"list": instances}}
    return make_capture(
        capture_id, body, timestamp, endpoint="instances", account_id=account_id
    )


def power_on(
    capture_id: int,
    account_id: int,
    name: str,
    timestamp: datetime,
    code: str = "Success",
) -> dict:
    return make_capture(
        capture_id,
        {"code": code},
        timestamp,
        endpoint="power_on",
        account_id=account_id,
        instance_uuid=name,
    )
