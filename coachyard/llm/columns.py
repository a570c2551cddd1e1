"""Shared column expressions for text operators."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, or by any ASCII character other than a digit or lowercase letter.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SPANS_TYPE = "array<struct<start: int, end: int>>"


def document_key() -> Column:
    """Build the document join key. It includes a text hash to distinguish rows with null or duplicate ids."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def pack_passthrough_columns(df: DataFrame, exclude: Collection[str] = ()) -> Column:
    """Pack the input columns into a `row` struct to avoid name collisions with intermediate columns."""
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in exclude
    )
    return F.struct(*(f"`{name}`" for name in escaped_names)).alias("row")


def lowercase_words(text: Column | str) -> Column:
    """Split text into alphanumeric words, lowercasing A-Z. Null text returns an empty array."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(ALPHANUMERIC_WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words. Null text returns 0."""
    return F.coalesce(
        F.regexp_count(text, F.lit(WHITESPACE_WORD_PATTERN)), F.lit(0)
    ).cast("long")


def explode_with_neighbours(values: Column, before: int, after: int) -> Column:
    """Explode an array into rows with a `position` and a `near` struct. An empty array yields one row of nulls.

    The fields of `near` are named by offset, from `-before` to `after`, and are null when out of bounds.
    Each row holds only these neighbours, so the cost is linear in the array length.
    """

    def shift_array(offset: int) -> Column:
        if offset < 0:
            return F.concat(F.array_repeat(F.lit(None), -offset), values)
        return F.slice(values, offset + 1, F.size(values)) if offset else values

    zipped = F.arrays_zip(
        *(
            shift_array(offset).alias(str(offset))
            for offset in range(-before, after + 1)
        )
    )
    return F.posexplode_outer(zipped).alias("position", "near")


def neighbours_at(offsets: Iterable[int]) -> Column:
    """Return an array of the elements at the given offsets in a row produced by `explode_with_neighbours`."""
    return F.array(*(F.col("near")[str(offset)] for offset in offsets))


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval `[start, end)`."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of the spans in an array."""
    return F.aggregate(
        spans, F.lit(0), lambda acc, x: acc + x["end"] - x["start"]
    ).cast("long")


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of disjoint spans."""

    def merge(bounds: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return F.transform(F.array(bounds), merge)[0]
