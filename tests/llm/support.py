"""Test helpers for building small synthetic corpora."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Input column names that could collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "key",
    "count",
    "size",
    "position",
    "line",
    "lines",
    "words",
    "digest",
    "token",
    "unit",
    "host",
    "template",
    "runs",
    "spans",
    "score",
    "copy",
    "copies",
    "n_words",
    "n_removed",
    "n_tokens",
    "toxic",
    "odd.name",
)

# Rows with null or blank text, null IDs and duplicate IDs.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (None, "no id"),
    (None, None),
    (9004, "one"),
    (9004, "other"),
]


def make_corpus(
    spark: SparkSession,
    docs: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a three-partition DataFrame, adding each conflicting column with its own name as the value."""
    return with_conflicting_columns(create_df(spark, schema, docs).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def make_numbered_text(prefix: str, count: int, separator: str = " ") -> str:
    """Build a text of `count` distinct words by appending an index to `prefix`."""
    return separator.join(f"{prefix}{i}" for i in range(count))


def positions_to_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open spans."""
    positions = set(positions)
    starts = sorted(position for position in positions if position - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(
                position + 1 for position in positions if position + 1 not in positions
            ),
        )
    )
