"""Strict parsing and type checking of JSON bodies.

``from_json`` coerces values and cannot distinguish a missing key from a null one. Bodies are therefore parsed into
a declared struct with variant leaf fields: a missing key is SQL null, and a present one keeps its JSON type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    isnull,
    lit,
    lower,
    md5,
    octet_length,
    regexp_extract_all,
    schema_of_variant,
    struct,
    substring,
    transform,
    try_variant_get,
    when,
)

# Casts to these schemas succeed for any JSON object or array, respectively, and for nothing else.
_ANY_OBJECT_SCHEMA = "struct<unused: boolean>"
_ANY_ARRAY_SCHEMA = "array<boolean>"

# Spark copies and prints variants recursively, and overflows the stack at fewer than 1,000 nesting levels.
MAX_VARIANT_DEPTH = 100

_UNLIMITED_DEPTH = 2**31 - 1
_JSON_TOKEN_PATTERN = r'[\[\]{}]|(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++)++'


def _end_sentinel() -> Column:
    """Return the hash of ``body`` as an end-of-input sentinel. A body cannot forge it by containing its own hash."""
    return md5(coalesce("body", lit("")))


def _parse_json_strict(text: Column | str, schema: str, max_depth: int) -> Column:
    """Parse ``text`` wrapped in an array, so that trailing content, which Spark otherwise ignores, is a syntax error."""
    strict_options = {"allowSingleQuotes": False, "allowNonNumericNumbers": False}
    limits = {
        "maxStringLen": _UNLIMITED_DEPTH,
        "maxNumLen": _UNLIMITED_DEPTH,
        "maxNestingDepth": min(max_depth + 1, _UNLIMITED_DEPTH),
    }
    wrapped_json = concat(lit("["), text, lit(',{"end":"'), _end_sentinel(), lit('"}]'))
    return from_json(wrapped_json, schema, strict_options | limits)


def is_json_object(max_depth: int = _UNLIMITED_DEPTH) -> Column:
    """Return whether ``body`` is a single complete JSON object, of any depth by default. Never null."""
    trailer = get(
        _parse_json_strict("body", "array<struct<end: string>>", max_depth), 1
    )
    return when(col("body").rlike(r"\A\s*\{"), trailer["end"]).eqNullSafe(
        _end_sentinel()
    )


def _truncate_nested_body() -> Column:
    """Truncate a valid JSON ``body`` by emptying the objects and arrays at ``MAX_VARIANT_DEPTH``."""

    def scan_token(state: Column, token: Column) -> Column:
        opens = token.isin("[", "{").cast("int")
        closes = token.isin("]", "}").cast("int")
        is_boundary = (opens + closes > 0) & (state.depth + opens == MAX_VARIANT_DEPTH)
        cut_offsets = when(
            is_boundary, array_append(state.cuts, state.at + opens)
        ).otherwise(state.cuts)
        offset = state.at + octet_length(token)
        return struct(
            (state.depth + opens - closes).alias("depth"),
            offset.alias("at"),
            cut_offsets.alias("cuts"),
        )

    def concat_segments(state: Column) -> Column:
        def extract_segment(start: Column, index: Column) -> Column:
            length = coalesce(get(state.cuts, index + 1), state.at) - start
            return when(
                index % 2 == 0,
                substring(col("body").cast("binary"), start + 1, length).cast("string"),
            )

        return array_join(transform(state.cuts, extract_segment), "")

    initial_state = struct(lit(0), lit(0), lit([0])).cast(
        "struct<depth: int, at: int, cuts: array<int>>"
    )
    return aggregate(
        regexp_extract_all("body", lit(_JSON_TOKEN_PATTERN), 0),
        initial_state,
        scan_token,
        concat_segments,
    )


def with_payload(captures: DataFrame, schema: str, path: str = "") -> DataFrame:
    """Add a ``payload`` column with the value at the dotted ``path`` of ``body``, parsed as ``schema``.

    The payload is null unless the body is a single complete JSON value that matches the schema at that path.
    Objects and arrays at ``MAX_VARIANT_DEPTH`` are emptied. For duplicate keys the last value is used; Spark only
    allows this through a session config, which this function sets.
    """
    captures.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    is_complete = (
        as_string(try_variant_get("_enclosed", "$[1].end", "variant"))
        == _end_sentinel()
    )
    value = try_variant_get("_enclosed", f"$[0].{path}" if path else "$[0]", schema)
    candidates = ("body", when(is_json_object(), _truncate_nested_body()))
    parsed = coalesce(
        *(_parse_json_strict(text, "variant", MAX_VARIANT_DEPTH) for text in candidates)
    )
    return (
        captures.withColumn("_enclosed", parsed)
        .withColumn("payload", when(is_complete, value))
        .drop("_enclosed")
    )


def payload_reject_conditions() -> dict[str, Column]:
    """Return the reject conditions for a null object ``payload``: too large for a variant, or invalid JSON."""
    return {
        "too_large": isnull("payload") & is_json_object(),
        "not_json": isnull("payload"),
    }


def _variant_sql_type(value: Column) -> Column:
    # Detect objects and arrays by casting: inferring their full schema overflows the stack if they are deeply nested.
    return (
        when(value.try_cast(_ANY_OBJECT_SCHEMA).isNotNull(), "OBJECT")
        .when(value.try_cast(_ANY_ARRAY_SCHEMA).isNotNull(), "ARRAY")
        .otherwise(schema_of_variant(value))
    )


def value_if_type(value: Column, sql_type: str) -> Column:
    """Cast a variant to ``sql_type`` if it has exactly that type, otherwise return null."""
    return when(_variant_sql_type(value) == sql_type, value.try_cast(sql_type))


def as_string(value: Column) -> Column:
    """Extract a JSON string, or null for any other type."""
    return value_if_type(value, "STRING")


def as_integer(value: Column) -> Column:
    """Extract a 64-bit JSON integer, or null for anything else, including ``"7"`` and ``7.0``."""
    return value_if_type(value, "BIGINT")


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean, or null for any other type."""
    return value_if_type(value, "BOOLEAN")


def has_value(value: Column) -> Column:
    """Return whether the key is present and not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_null_or_type(value: Column, sql_type: str) -> Column:
    """Return whether the key is present and is either JSON null or of type ``sql_type``."""
    return value.isNotNull() & _variant_sql_type(value).isin("VOID", sql_type)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    sql_type = _variant_sql_type(value)
    return (
        when(is_variant_null(value), "null")
        .when(sql_type.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), lower(sql_type))
        .otherwise("number")
    )
