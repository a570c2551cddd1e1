"""Parsing of raw feed text into typed rows, with a validation status for each row and file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachyard.functions.feed import is_missing, malformed_reason, parse_field
from coachyard.operators.frames import explode_rows
from coachyard.schema import FEED_FIELDS, FILE_FAULTS


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the eight feed fields, using null for missing or malformed values, and add the row's `status`.

    The status is 'malformed' if any field is malformed, else 'incomplete' if any is missing, else 'usable'.
    `incomplete` flags any row with a missing field, including malformed rows. Other columns pass through.
    """
    passthrough_cols = [
        column for column in records.columns if column not in FEED_FIELDS
    ]
    typed_cols = (f"parsed_{field} AS {field}" for field in FEED_FIELDS)
    return _with_parsed_fields(records).selectExpr(
        *passthrough_cols, *typed_cols, "status", "incomplete"
    )


def usable_records(records: DataFrame) -> DataFrame:
    """Return the parsed rows that have no missing or malformed fields."""
    return (
        parse_records(records)
        .drop("status", "incomplete")
        .dropna(subset=list(FEED_FIELDS))
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with each invalid field's name, reason and raw value in `faults`."""
    errors = F.array_compact(F.array(*(_field_fault(field) for field in FEED_FIELDS)))
    return (
        _with_parsed_fields(records)
        .filter("status != 'usable'")
        .select(*records.columns, errors.alias("faults"))
    )


def file_verdicts(parsed: DataFrame) -> DataFrame:
    """Return one row per file with its record counts and `status`: 'sound', 'malformed' or its `file_fault`.

    A single malformed value rejects the whole file, because it suggests a faulty export. Missing values are
    routine and reject only the affected record. Counts are null for unreadable files.
    """
    error = F.lit(None)
    if "file_fault" in parsed.columns:
        # Aggregating the string column directly would force a sort-based aggregation.
        error = F.coalesce(
            *(
                F.expr(f"IF(any(file_fault = '{name}'), '{name}', NULL)")
                for name in FILE_FAULTS
            )
        )
    aggs = {
        "record_count": F.count("line_no"),
        "incomplete_records": F.expr("count_if(line_no IS NOT NULL AND incomplete)"),
        "malformed_records": F.expr("count_if(status = 'malformed')"),
        "first_malformed_record": F.expr(
            "min(IF(status = 'malformed', line_no, NULL))"
        ),
    }
    files = parsed.groupBy("file_id").agg(
        error.alias("fault"), *(agg.alias(name) for name, agg in aggs.items())
    )
    return files.selectExpr(
        "file_id",
        "coalesce(fault, IF(malformed_records > 0, 'malformed', 'sound')) AS status",
        *(f"IF(fault IS NULL, {name}, NULL) AS {name}" for name in aggs),
    )


def file_order(records: DataFrame) -> Column:
    """Return a numeric sort key for files. File names are hashed, giving an arbitrary but deterministic order."""
    return (
        F.xxhash64("file_id")
        if dict(records.dtypes)["file_id"] == "string"
        else F.col("file_id")
    )


def _with_parsed_fields(records: DataFrame) -> DataFrame:
    """Add `parsed_<field>` and `missing_<field>` for each raw field, plus the row's `status` and `incomplete` flag."""
    # Emitting the values from a generator blocks predicate pushdown below the parse, which would otherwise
    # parse each value twice.
    parsed_cols = {f"parsed_{field}": parse_field(field) for field in FEED_FIELDS}
    parsed = records.select("*", explode_rows([parsed_cols]))
    parsed = parsed.withColumns(
        {f"missing_{field}": is_missing(field) for field in FEED_FIELDS}
    )
    is_usable = " AND ".join(f"parsed_{field} IS NOT NULL" for field in FEED_FIELDS)
    is_malformed = " OR ".join(
        f"parsed_{field} IS NULL AND NOT missing_{field}" for field in FEED_FIELDS
    )
    return parsed.selectExpr(
        "*",
        f"CASE WHEN {is_usable} THEN 'usable' WHEN {is_malformed} THEN 'malformed' ELSE 'incomplete' END AS status",
        f"{' OR '.join(f'missing_{field}' for field in FEED_FIELDS)} AS incomplete",
    )


def _field_fault(field: str) -> Column:
    reason = f"IF(missing_{field}, 'missing', '{malformed_reason(field)}')"
    error = f"struct('{field}' AS field_name, {reason} AS reason, {field} AS raw_value)"
    return F.expr(f"CASE WHEN parsed_{field} IS NULL THEN {error} END")
