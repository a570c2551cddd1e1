"""Fuzzy string matching within edit distance 1, using blocking keys to avoid a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachyard.sources.scratch import materialize

EDIT_KEY = ["place", "rest"]


def with_edit_keys(rows: DataFrame, text_col: str) -> DataFrame:
    """Explode each row into one row per `EDIT_KEY`. Strings share a key only if they are within one edit.

    Each position yields two keys: the string with that character deleted, and the unchanged string, which
    represents an insertion at that position. This covers every insertion, deletion and substitution.
    """
    deletion_expr = f"concat(left({text_col}, place), substr({text_col}, place + 2))"
    positions = rows.selectExpr(
        "*", f"explode(sequence(0, length({text_col}))) AS place"
    )
    return positions.selectExpr(
        "*", f"explode(array({text_col}, {deletion_expr})) AS rest"
    )


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges between ids that connect all strings that are equal or one code point edit apart.

    `texts` has an id and a text column. Linking each string to the minimum id for each of its edit keys
    preserves connectivity. After deduplication, a key has at most one string per character of the alphabet.
    """
    texts = texts.toDF("id", "text")
    distinct_texts = materialize(
        texts.groupBy("text").agg(F.min("id").alias("first_id"))
    )
    min_id = F.min("first_id").over(Window.partitionBy(*EDIT_KEY))
    fuzzy_edges = with_edit_keys(distinct_texts, "text").select(
        "first_id", min_id.alias("id")
    )
    return (
        texts.join(distinct_texts, "text").select("first_id", "id").union(fuzzy_edges)
    )
