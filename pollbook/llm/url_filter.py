"""Match URLs against allowlists and blocklists using hashed expressions and only built-in Spark functions.

Each URL is expanded into the host suffix and path prefix combinations that a rule could match. These expressions
are equi-joined to the rules on a SHA-256 prefix, matches are verified against the full digest, and the rule with
the highest precedence is selected. The cost per URL is independent of the number of rules.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    inline,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    startswith,
    struct,
    substring,
    translate,
    unhex,
)

from pollbook.session import prepare_for_join, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(verdict, host, path)`` rules. Read large lists from storage instead."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(rows.cast("array<struct<verdict:string,host:string,path:string>>"))
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _hash_prefix(digest_col: str, prefix_bytes: int) -> Column:
    return conv(F.hex(substring(digest_col, 1, prefix_bytes)), 16, 10).cast("long")


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & host.rlike("^[^/]+$")
        & ((path == "") | path.startswith("/"))
    )
    precedence = struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host"),
        "verdict",
        rule.alias("rule"),
    )
    hashed_rules = rules.where(is_valid).select(
        unhex(sha2(rule, 256)).alias("rule_digest"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        precedence.alias("precedence"),
    )
    return hashed_rules.distinct().withColumn(
        "prefix", _hash_prefix("rule_digest", prefix_bytes)
    )


def _hash_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the ``digest`` of each host suffix and path prefix whose label count and length occur in the rules."""
    # Safe to collect: the size of each set is bounded by the length of the longest rule.
    rule_sizes = rules.agg(collect_set("labels"), collect_set("path_length")).first()
    label_counts, path_lengths = (lit(sizes).cast("array<int>") for sizes in rule_sizes)
    labels = split("host", r"\.")
    suffix = array_join(F.slice(labels, -col("labels"), col("labels")), ".")
    return (
        urls.withColumn(
            "labels",
            explode(F.filter(label_counts, lambda count: count <= size(labels))),
        )
        .withColumn(
            "length",
            explode(F.filter(path_lengths, lambda length: length <= F.length("path"))),
        )
        .select(
            "host",
            "path",
            unhex(sha2(concat(suffix, left("path", "length")), 256)).alias("digest"),
        )
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each row's ``url``, the best matching ``rule`` and its ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path. Precedence goes to the longest rule, then the longer host, then block over allow.
    If no rule matches, ``rule`` is null and the verdict is ``default``. A rule without a path matches every path.
    Rules with a missing host, an unknown verdict or a path that does not start with ``/`` are ignored.

    A null URL, or one without ``://``, has an empty host and path. All rows are preserved, including duplicates,
    and empty input returns no rows. The four new columns overwrite input columns with the same names.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "default must be 'allow' or 'block', and prefix_bytes from 1 to 7."
        )
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_pages = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": _ascii_lower(host), "path": path}
    )
    # Materialize so that Spark can broadcast a small rule set, or split skewed keys when joining a large one.
    hashed_rules = materialize(_hash_rules(rules, prefix_bytes), "url-rules")
    verdicts = (
        _hash_url_expressions(
            parsed_pages.select("host", "path").distinct(), hashed_rules
        )
        .withColumn("prefix", _hash_prefix("digest", prefix_bytes))
        .join(hashed_rules, "prefix")
        # Use startswith because Spark would add an equality predicate to the join key.
        .where(startswith("digest", "rule_digest"))
        .groupBy("host", "path")
        .agg(F.max("precedence").alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    joined = parsed_pages.join(
        prepare_for_join(verdicts, "url-verdicts"), ["host", "path"], "left"
    )
    return joined.select(
        parsed_pages["*"], "rule", coalesce("verdict", lit(default)).alias("verdict")
    )
