"""Parsers for game service responses: owned games and recently played games."""

from functools import reduce
from operator import and_, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    col,
    exists,
    explode,
    forall,
    greatest,
    isnull,
    length,
    posexplode,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from pollbook import schemas
from pollbook.functions.payload import (
    MAX_VARIANT_DEPTH,
    has_value,
    is_json_object,
    json_type,
    value_if_type,
    payload_reject_conditions,
    with_payload,
)
from pollbook.session import repartition_if_small
from pollbook.sources.captures import (
    finalize_parse,
    filter_by_endpoint,
    deduplicate_captures,
)
from pollbook.sources.raw_json import extract_raw_objects

# Output column -> (source JSON key, expected type).
_GAME_FIELD_MAPPING = {
    "appid": ("appid", "BIGINT"),
    "game_name": ("name", "STRING"),
    "img_icon_url": ("img_icon_url", "STRING"),
    "playtime_forever": ("playtime_forever", "BIGINT"),
    "playtime_windows_forever": ("playtime_windows_forever", "BIGINT"),
    "playtime_mac_forever": ("playtime_mac_forever", "BIGINT"),
    "playtime_linux_forever": ("playtime_linux_forever", "BIGINT"),
    "rtime_last_played": ("rtime_last_played", "BIGINT"),
}
_GAME_FIELDS = ", ".join(f"{key}: variant" for key, _ in _GAME_FIELD_MAPPING.values())
_OWNED_GAMES_SCHEMA = f"struct<response: struct<games: array<struct<{_GAME_FIELDS}>>>>"

_EXTREME_NUMBER_PATTERN = r"[0-9](?:[eE][-+]?[0-9]{3}|[0-9]{38})[0-9.]*+\s*+[]},eE]"


def _cast_game(raw: Column) -> Column:
    values = {
        name: value_if_type(raw[key], sql_type)
        for name, (key, sql_type) in _GAME_FIELD_MAPPING.items()
    }
    return struct(
        [
            value.cast(schemas.GAME_COLUMNS[name]).alias(name)
            for name, value in values.items()
        ]
    )


def _has_required_fields(raw: Column) -> Column:
    return reduce(
        and_, (raw[key].isNotNull() for key, _ in _GAME_FIELD_MAPPING.values())
    )


def _has_cast_failure(raw: Column, game: Column) -> Column:
    return reduce(
        or_,
        (
            game[name].isNull() & has_value(raw[key])
            for name, (key, _) in _GAME_FIELD_MAPPING.items()
        ),
    )


def _exceeds_max_length(game: Column) -> Column:
    return greatest(
        *(
            length(game[name]) > limit
            for name, limit in schemas.GAME_MAX_LENGTHS.items()
        )
    )


def parse_owned_games(captures: DataFrame) -> DataFrame:
    """Parse each library response into a row with a possibly empty ``games`` array.

    Every game must have all eight keys, each either null or of valid type and length. A single invalid game
    rejects the whole response, because dropping it would look like a deletion from the library.
    """
    raw_games = col("payload.response.games")
    parsed_df = with_payload(filter_by_endpoint(captures, "owned"), _OWNED_GAMES_SCHEMA)
    return finalize_parse(
        parsed_df.withColumn("games", transform(raw_games, _cast_game)),
        no_response=isnull("body"),
        **payload_reject_conditions(),
        no_game_list=raw_games.isNull(),
        missing_key=~forall(raw_games, _has_required_fields),
        wrong_type=array_contains(
            zip_with(raw_games, "games", _has_cast_failure), True
        ),
        overlong_text=exists("games", _exceeds_max_length),
    )


def flatten_owned_games(libraries_df: DataFrame) -> DataFrame:
    """Explode valid responses into one row per game, with its position in the list."""
    capture_cols = ["capture_id", "owner_id", "captured_at"]
    exploded_df = libraries_df.select(
        *capture_cols, posexplode("games").alias("pos", "game")
    )
    return exploded_df.select(*capture_cols, "pos", "game.*")


def _fields(parsed_df: DataFrame) -> DataFrame:
    capture_cols = ["capture_id", "owner_id"]
    # Use posexplode_outer so Spark does not infer a filter that would parse each body again.
    exploded_df = parsed_df.select(
        *capture_cols, posexplode_outer("payload").alias("pos", "fields")
    )
    return exploded_df.select(
        *capture_cols, "pos", explode("fields").alias("field_name", "value")
    )


def flatten_recent_games(
    captures: DataFrame, path: str = "response.games"
) -> DataFrame:
    """Return one row per field of each object in the array at ``path``, since the feed has no fixed schema.

    Spark cannot serialize deeply nested values or numbers outside the range of a double. The rare bodies that
    may contain them fall back to a UDF that extracts each field's raw JSON text.
    """

    @arrow_udf("array<map<string, string>>")
    def extract_raw_fields(bodies: pa.Array) -> pa.Array:
        objects = (extract_raw_objects(body.as_py(), path) for body in bodies)
        return pa.array(objects, pa.list_(pa.map_(pa.string(), pa.string())))

    # Deduplicate before parsing, since these bodies are smaller than the exploded rows.
    recent_df = repartition_if_small(
        deduplicate_captures(captures.where(col("endpoint") == "recent"))
    )
    needs_udf = (
        col("body").rlike(_EXTREME_NUMBER_PATTERN) | ~is_json_object(MAX_VARIANT_DEPTH)
    ) & is_json_object()
    value = col("value")
    field_type = col("field_type")
    native_df = _fields(
        with_payload(recent_df.where(~needs_udf), "array<map<string, variant>>", path)
    )
    fallback_df = _fields(
        recent_df.where(needs_udf).withColumn("payload", extract_raw_fields("body"))
    )
    shallow_json = (
        when(value.startswith("{"), "{}")
        .when(value.startswith("["), "[]")
        .otherwise(value)
    )
    typed_fallback_df = with_payload(
        fallback_df.withColumns({"json_value": value, "body": shallow_json}), "variant"
    )
    return (
        native_df.withColumn("json_value", to_json(value))
        .unionByName(
            typed_fallback_df.drop("body", "value").withColumnRenamed(
                "payload", "value"
            )
        )
        .withColumn("field_type", json_type(value))
        .select(
            *native_df.drop("value").columns,
            field_type,
            when(field_type.isin("string", "boolean"), value.try_cast("string")).alias(
                "text_value"
            ),
            when(field_type == "number", value.try_cast("double")).alias(
                "number_value"
            ),
            "json_value",
        )
    )
