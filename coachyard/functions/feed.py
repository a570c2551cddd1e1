"""Missing-value detection and parsing for individual feed fields.

Each function takes the name of a string column. The parsers return null for missing or malformed values
and never raise, so callers can count and locate invalid values instead of failing on the first one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachyard.schema import NAME_LIMITS, TIME_FIELDS

# Null markers written by spreadsheets and export tools. They are matched exactly.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Timestamps use day/month/year hour:minute, with optional zero padding. Counts may have a fractional part.
TIME_PATTERN = r"(\d\d?)/(\d\d?)/((?!0000)\d{4}) (\d\d?:\d\d?)"
PADDED_TIME_PATTERN = r"\d\d/\d\d/(?!0000)\d{4} \d\d?:\d\d?"
COUNT_PATTERN = r"-?\d+(\.\d+)?"

_TOKEN_LIST = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def is_missing(column: str) -> Column:
    """Check whether the value is null or a missing-value token."""
    return F.expr(f"{column} IS NULL OR {column} IN ({_TOKEN_LIST})")


def null_if_missing(column: str) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return F.expr(f"CASE WHEN {column} NOT IN ({_TOKEN_LIST}) THEN {column} END")


def parse_name(column: str, max_length: int) -> Column:
    """Parse a name of at most `max_length` code points, without trimming or case folding."""
    length_check = (
        f"octet_length({column}) <= {max_length} OR length({column}) <= {max_length}"
    )
    return F.expr(
        f"CASE WHEN ({length_check}) AND {column} NOT IN ({_TOKEN_LIST}) THEN {column} END"
    )


def parse_time(column: str) -> Column:
    """Parse a day-first timestamp string as TIMESTAMP_NTZ.

    The string is reordered to ISO format, and the cast validates the date. Most dates are zero-padded and can be
    reordered by position, which is much cheaper than a regex replacement.
    """
    substring_sql = f"concat(substr({column}, 7, 4), '-', substr({column}, 4, 2), '-', left({column}, 2), substr({column}, 11))"
    regex_sql = f"regexp_replace({column}, r'{TIME_PATTERN}', '$3-$2-$1 $4')"
    iso_string = F.expr(
        f"CASE WHEN {_full_match_sql(column, PADDED_TIME_PATTERN)} THEN {substring_sql} "
        f"WHEN {_full_match_sql(column, TIME_PATTERN)} THEN {regex_sql} END"
    )
    return iso_string.try_cast("timestamp_ntz")


def parse_count(column: str) -> Column:
    """Parse a passenger count as a 32-bit integer, rounding half away from zero."""
    rounded_sql = f"try_cast(try_cast({column} AS DECIMAL(10, 0)) AS INT)"
    return F.expr(
        f"CASE WHEN {_full_match_sql(column, COUNT_PATTERN)} THEN {rounded_sql} END"
    )


def parse_field(field: str, column: str | None = None) -> Column:
    """Apply the parser for a feed field to `column`, which defaults to the field name."""
    column = column or field
    if field in NAME_LIMITS:
        return parse_name(column, NAME_LIMITS[field])
    return parse_time(column) if field in TIME_FIELDS else parse_count(column)


def malformed_reason(field: str) -> str:
    """Return the reason code used when this field is present but cannot be parsed."""
    if field in NAME_LIMITS:
        return "too_long"
    return "bad_time" if field in TIME_FIELDS else "bad_count"


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'\A{pattern}\z'"
