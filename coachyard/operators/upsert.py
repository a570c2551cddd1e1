"""Upsert rows into a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Insert unmatched source rows and update `update_cols` on matched target rows.

    Keys must be unique and non-null on both sides. A source null overwrites the target value. Columns missing
    from `source` are null in inserted rows. No rows are deleted. The result has the target columns and
    `outcome`, which is 'inserted', 'updated' or 'kept'.
    """

    def build_merge_expr(column: str) -> str:
        if column in keys:
            return column
        if column not in source.columns:
            return f"old.{column}"
        use_source = "new.present" if column in update_cols else "old.present IS NULL"
        return f"IF({use_source}, new.{column}, old.{column}) AS {column}"

    old = target.withColumn("present", F.lit(True)).alias("old")
    new = source.withColumn("present", F.lit(True)).alias("new")
    return old.join(new, list(keys), "full").selectExpr(
        *map(build_merge_expr, target.columns),
        "CASE WHEN old.present IS NULL THEN 'inserted' WHEN new.present THEN 'updated' ELSE 'kept' END AS outcome",
    )
