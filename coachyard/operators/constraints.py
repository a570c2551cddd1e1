"""Validation of the constraints declared in `schema`, which Parquet itself does not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachyard.operators.frames import union_all
from coachyard.schema import Table
from coachyard.sources.tables import TableSource

# Row-level rules, which can be checked independently of the table's other rows.
ROW_RULES = ("not_null", "foreign_key", "domain")


def exceeds_int(column: str) -> Column:
    return F.expr(f"{column} < {-(2**31)} OR {column} > {2**31 - 1}")


def exceeds_length(column: str, max_length: int) -> Column:
    return F.expr(f"length({column}) > {max_length}")


def with_violations(
    df: DataFrame, table: Table, parent_tables: TableSource
) -> DataFrame:
    """Add a boolean `breaks_<rule>` column for each of `ROW_RULES`, plus `is_invalid`, true if any is set.

    A null can only violate the not-null rule, never a foreign key or domain rule.
    """
    checked = df
    for column, parent in table.parents.items():
        parent_keys = parent_tables.read(parent).selectExpr(
            f"{parent.key} AS {column}", f"true AS knows_{column}"
        )
        checked = checked.join(parent_keys, column, "left")

    out_of_range = [exceeds_int(column) for column in table.columns_of("int")]
    if table.name_limit:
        out_of_range.append(exceeds_length("name", table.name_limit))
    violations = {
        "not_null": [F.isnull(column) for column in table.required],
        "foreign_key": [
            F.expr(f"{column} IS NOT NULL AND knows_{column} IS NULL")
            for column in table.parents
        ],
        "domain": out_of_range,
    }
    checked = checked.select(
        *df.columns,
        *(_any(violations[rule]).alias(f"breaks_{rule}") for rule in ROW_RULES),
    )
    return checked.withColumn(
        "is_invalid", F.greatest(*(f"breaks_{rule}" for rule in ROW_RULES))
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `count`. Keys containing a null are ignored."""
    return (
        df.dropna(subset=list(key_cols)).groupBy(*key_cols).count().filter("count > 1")
    )


def count_violations(
    df: DataFrame, table: Table, parent_tables: TableSource
) -> DataFrame:
    """Return `rule_name` and the number of `violating_rows` for each of the five constraint types."""
    counts = [F.count_if(f"breaks_{rule}").alias(rule) for rule in ROW_RULES]
    results = [with_violations(df, table, parent_tables).agg(*counts)]
    for rule, key_cols in (("primary_key", [table.key]), ("unique", table.unique)):
        if key_cols:
            results.append(
                find_duplicate_keys(df, key_cols).agg(
                    F.zeroifnull(F.sum("count")).alias(rule)
                )
            )
        else:
            results[0] = results[0].withColumn(rule, F.lit(0))
    return union_all(
        result.unpivot([], None, "rule_name", "violating_rows") for result in results
    )


def _any(conditions: Sequence[Column]) -> Column:
    return F.greatest(F.lit(False), *conditions) if conditions else F.lit(False)
