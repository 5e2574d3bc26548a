"""Explicit schemas for the landed, parsed and stored tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Maximum lengths of the stored string columns, in code points.
GAME_MAX_LENGTHS = {"appid": 100, "game_name": 255, "img_icon_url": 255}
RANKING_MAX_LENGTHS = {
    "spoken_language": 100,
    "list_language": 100,
    "repository_name": 200,
}
DETAIL_MAX_LENGTHS = {"license": 100, "about": 1000, "about_link": 255}

_POLL_COLUMNS = {"captured_at": TIMESTAMP, "landed_at": TIMESTAMP}
_RESPONSE_COLUMNS = {**_POLL_COLUMNS, "http_status": INT, "body": STRING}
_LIST_KEY_COLUMNS = {"spoken_language": STRING, "list_language": STRING}

GAME_COLUMNS = {
    "appid": STRING,
    "game_name": STRING,
    "img_icon_url": STRING,
    "playtime_forever": LONG,
    "playtime_windows_forever": LONG,
    "playtime_mac_forever": LONG,
    "playtime_linux_forever": LONG,
    "rtime_last_played": LONG,
}
INCREMENT_COLUMNS = {
    "playtime": LONG,
    "playtime_windows": LONG,
    "playtime_mac": LONG,
    "playtime_linux": LONG,
    "rtime_last_played": LONG,
}

LISTING_CAPTURES = columns(capture_id=LONG, **_LIST_KEY_COLUMNS, **_RESPONSE_COLUMNS)
REPO_CAPTURES = columns(
    capture_id=LONG, endpoint=STRING, repository_name=STRING, **_RESPONSE_COLUMNS
)
LIBRARY_CAPTURES = columns(
    capture_id=LONG, endpoint=STRING, owner_id=LONG, **_RESPONSE_COLUMNS
)
FLEET_CAPTURES = columns(
    capture_id=LONG,
    endpoint=STRING,
    account_id=LONG,
    instance_uuid=STRING,
    **_RESPONSE_COLUMNS,
)
LANDED_CAPTURES = columns(
    source=STRING,
    request_key=STRING,
    instance_uuid=STRING,
    capture_id=LONG,
    **_RESPONSE_COLUMNS,
)

OBSERVATIONS = columns(
    capture_id=LONG,
    **_LIST_KEY_COLUMNS,
    **_POLL_COLUMNS,
    sort_index=INT,
    repository_name=STRING,
    repo_language=STRING,
    repo_star=LONG,
    repo_fork=LONG,
    repo_star_today=LONG,
)
USAGE_SNAPSHOTS = columns(owner_id=LONG, **_POLL_COLUMNS, pos=INT, **GAME_COLUMNS)
INSTANCE_STATES = columns(
    account_id=LONG,
    **_POLL_COLUMNS,
    pos=INT,
    instance_uuid=STRING,
    instance_status=STRING,
    stopped_valid=BOOLEAN,
    stopped_time=TIMESTAMP,
)

RANKINGS = columns(
    **_LIST_KEY_COLUMNS,
    list_date=DATE,
    sort_index=INT,
    repository_name=STRING,
    repo_star=LONG,
    repo_star_today=LONG,
)
ENTITIES = columns(
    repository_name=STRING,
    repo_language=STRING,
    fork_num=LONG,
    star_num=LONG,
    license=STRING,
    last_updated=LONG,
    created_at=LONG,
    readme=STRING,
    about=STRING,
    about_link=STRING,
    ai_summary=STRING,
    last_flush_time=LONG,
    delete_time=LONG,
    first_in_trending=DATE,
    top_in_trending=INT,
    last_in_trending=DATE,
    in_trending_time=LONG,
)
LIBRARY_SNAPSHOT = columns(
    owner_id=LONG, captured_at=TIMESTAMP, pos=INT, **GAME_COLUMNS
)
USAGE_LEDGER = columns(
    ledger_id=LONG,
    owner_id=LONG,
    appid=STRING,
    game_name=STRING,
    **INCREMENT_COLUMNS,
    create_time=TIMESTAMP,
    update_time=TIMESTAMP,
)
COMPACTED_LEDGER = StructType([*USAGE_LEDGER, *columns(folded_rows=LONG)])
RESTATED_LEDGER = StructType(
    [*USAGE_LEDGER, *columns(removed_copies=LONG, adjusted=BOOLEAN)]
)
USAGE_INCREMENTS = columns(
    owner_id=LONG,
    appid=STRING,
    captured_at=TIMESTAMP,
    game_name=STRING,
    **INCREMENT_COLUMNS,
)
LIST_FILTERS = columns(filter_kind=STRING, filter_code=STRING, filter_order=INT)

INPUT_SCHEMAS = {
    "listing_captures": LISTING_CAPTURES,
    "repo_captures": REPO_CAPTURES,
    "library_captures": LIBRARY_CAPTURES,
    "fleet_captures": FLEET_CAPTURES,
    "observations": OBSERVATIONS,
    "usage_snapshots": USAGE_SNAPSHOTS,
    "instance_states": INSTANCE_STATES,
    "rankings": RANKINGS,
    "entities": ENTITIES,
    "usage_ledger": USAGE_LEDGER,
    "list_filters": LIST_FILTERS,
}
CAPTURE_TABLES = (
    "listing_captures",
    "repo_captures",
    "library_captures",
    "fleet_captures",
)

# Sentinel filter code meaning "no filter".
NO_FILTER = "any"

# Default values for columns omitted on insert, by table.
COLUMN_DEFAULTS = {
    "rankings": {"spoken_language": NO_FILTER, "list_language": NO_FILTER},
    "entities": {"in_trending_time": 0},
    "usage_ledger": {},
}
