"""String expressions for key normalization, trimming, integer parsing and base64 decoding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_extract,
    replace,
    try_to_binary,
    when,
)

# Every character with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def name_key() -> Column:
    """Return the lowercased repository name, used as a case-insensitive key."""
    return lower("repository_name").alias("name_key")


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. A plain ``trim`` would leave line breaks."""
    return btrim(text, lit(WHITESPACE_CHARS))


def parse_integer(text: Column) -> Column:
    """Parse an integer such as ``12,345``. Returns null unless the whole string is a 64-bit integer."""
    digits = replace(text, lit(","))
    return when(digits.rlike(r"\A[+-]?[0-9]+\z"), digits.try_cast("long"))


def extract_first_integer(text: Column) -> Column:
    """Parse the first sequence of digits and commas. Returns 0 if there is none, or null if it has no digits."""
    match = regexp_extract(text, "[0-9,]+", 0)
    return when(match != "", parse_integer(match)).otherwise(lit(0).cast("long"))


def decode_base64(text: Column) -> Column:
    """Decode standard, padded base64 without whitespace. Returns null for anything else."""
    return when(octet_length(text) % 4 == 0, try_to_binary(text, lit("base64")))


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null or empty."""
    return coalesce(text, lit("")) == ""
