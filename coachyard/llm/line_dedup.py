"""Deleting lines that occurred earlier in the corpus, by winnowing and an exact join. Built-in functions only.

The smallest line hash of every `min_lines` consecutive lines is a fingerprint, so two copies of a run that long
always share one (Schleimer et al., 2003). Each fingerprint is joined to its earliest position only, never to
all of them, and the match is extended both ways. A fingerprint carries just enough neighbours to reach the next
one, and extended matches that touch make up a run.

Winnowing cannot see a repeat that is shorter than its window. So the hash of each line outside those runs is
joined to its earliest position, and every later copy goes too, however short or rare the line is.

Lines end at a line feed and are compared by 64-bit hash, without the white space around them. Blank lines
neither count towards a run nor break it. Earlier means a smaller `doc_id`, null last, and then a smaller line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachyard.llm.columns import (
    document_key,
    merge_spans,
    neighbours_at,
    pack_passthrough_columns,
    span,
    total_span_length,
    explode_with_neighbours,
)
from coachyard.llm.key_filter import sparse_left_join, split_by_keys
from coachyard.llm.scratch import store, materialize_result

MIN_LINES = 3
_WHITE_SPACE = " \t\r\x0b\x0c"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, *, keep_shorter: bool = False
) -> DataFrame:
    """Delete from `text` each line that also stands earlier, here or elsewhere.

    With `keep_shorter`, only the runs of at least `min_lines` lines that also start earlier are deleted. Without
    it, `min_lines` is just the winnowing window and does not change the result.

    Every row stays, and gets `n_lines`, `n_removed` and the `removed_runs`, in line numbers of the input from 0.
    Columns of those names are replaced. A null text stays null and has no lines. Rows that agree in id and text
    are one document and get the same answer; different texts under one id are ordered by their hash.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    runs = materialize_result(
        docs.sparkSession, lambda: _find_runs_to_remove(docs, min_lines, keep_shorter)
    )
    outputs = ("text", "n_lines", "n_removed", "removed_runs")
    rows = docs.select(
        pack_passthrough_columns(docs, outputs), document_key().alias("doc"), "text"
    )
    rows = sparse_left_join(rows, runs, "doc")
    lines = F.col("lines")
    numbers = F.col("numbers")
    removed = F.col("removed_runs")
    rows = rows.withColumn("lines", F.split("text", "\n"))
    rows = rows.withColumn(
        "numbers",
        _prevent_inlining(F.when(F.isnotnull("runs"), _non_blank_line_indices(lines))),
    )
    renumbered = F.transform(
        "runs", lambda run: span(numbers[run["start"]], numbers[run["end"] - 1] + 1)
    )
    figures = {
        "text": F.when(F.isnull("runs"), F.col("text")).otherwise(
            _remove_runs(lines, removed)
        ),
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        "n_removed": total_span_length(removed),
    }
    rows = rows.withColumn("removed_runs", F.coalesce(renumbered, F.array()))
    return rows.withColumns(figures).select("row.*", *outputs)


def _prevent_inlining(value: Column) -> Column:
    """Keep the optimizer from repeating a costly value in every expression that reads it."""
    return F.explode(F.array(value))


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITE_SPACE))


def _non_blank_line_indices(lines: Column) -> Column:
    return F.array_compact(
        F.transform(lines, lambda line, number: F.when(_trim_line(line) != "", number))
    )


def _segments_outside_runs(lines: Column, runs: Column) -> Column:
    """The stretches before, between and after the runs, each with its `start` and its `lines`."""

    def stretch(start: Column, end: Column) -> Column:
        return F.struct(
            start.alias("start"), F.slice(lines, start + 1, end - start).alias("lines")
        )

    starts = F.concat(F.array(F.lit(0)), runs["end"])
    ends = F.concat(runs["start"], F.array(F.size(lines)))
    return F.zip_with(starts, ends, stretch)


def _remove_runs(lines: Column, runs: Column) -> Column:
    return F.array_join(F.flatten(_segments_outside_runs(lines, runs)["lines"]), "\n")


def _find_runs_to_remove(
    docs: DataFrame, min_lines: int, keep_shorter: bool
) -> DataFrame:
    """Each `doc` that loses lines, with the maximal `runs` of them among the filled lines."""
    filled = F.filter(
        F.transform(F.split("text", "\n"), _trim_line), lambda line: line != ""
    )
    hashes = F.transform(filled, lambda line: F.xxhash64(line))
    hashed = store(docs.select(document_key().alias("doc"), hashes.alias("hashes")))
    runs = materialize_result(
        docs.sparkSession,
        lambda: _find_duplicate_runs(
            store(_build_fingerprints(hashed, min_lines)), min_lines
        ),
    )
    if keep_shorter:
        return runs
    shorter = _find_duplicate_lines(store(_lines_outside_runs(hashed, runs)))
    repeats = shorter.select("doc", span(F.col("line"), F.col("line") + 1).alias("run"))
    repeats = repeats.union(runs.select("doc", F.explode("runs")))
    return repeats.groupBy("doc").agg(merge_spans(F.collect_set("run")).alias("runs"))


def _lines_outside_runs(hashed: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per filled `line` that no run covers, with its `hash`. The first copy of every line is among them."""
    stretches = _segments_outside_runs(F.col("hashes"), F.coalesce("runs", F.array()))
    rows = hashed.join(runs, "doc", "left").select("doc", F.inline(stretches))
    rows = rows.select("doc", "start", F.posexplode("lines").alias("offset", "hash"))
    return rows.select("hash", "doc", (F.col("start") + F.col("offset")).alias("line"))


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """The lines whose `hash` also has an earlier position."""
    earliest = lines.groupBy("hash").agg(
        F.min(_position_key()).alias("earliest"), F.count("*").alias("uses")
    )
    repeated = store(earliest.filter("uses > 1").drop("uses"))
    candidates, _ = split_by_keys(lines, repeated, "hash")
    return candidates.join(repeated, "hash").filter(
        _position_key() != F.col("earliest")
    )


def _position_key() -> Column:
    return F.struct(F.isnull("doc.doc_id").alias("is_anonymous"), "doc", "line")


def _build_fingerprints(hashed: DataFrame, min_lines: int) -> DataFrame:
    """One row per selected line, numbered among the filled lines, with the hashes `before` and `after` it.

    Both lists lead away from the line and end in nulls at the document's edge. For each window that selected
    the line, `offsets` says how many lines before it that window starts.
    """
    rows = hashed.select(
        "doc", explode_with_neighbours(F.col("hashes"), min_lines - 1, min_lines - 1)
    ).select(
        F.col("near")["0"].alias("fingerprint"),
        "doc",
        F.col("position").alias("line"),
        neighbours_at(range(-1, -min_lines, -1)).cast("array<long>").alias("before"),
        neighbours_at(range(1, min_lines)).cast("array<long>").alias("after"),
    )
    # Of equal minima in a window, the rightmost is selected.
    left = _count_leading_true(
        F.transform("before", lambda other: other >= F.col("fingerprint"))
    )
    right = _count_leading_true(
        F.transform("after", lambda other: other > F.col("fingerprint"))
    )
    selected = rows.filter(F.isnotnull("line") & (left + right >= min_lines - 1))
    return selected.withColumn("offsets", F.sequence(min_lines - 1 - right, left))


def _find_duplicate_runs(fingerprints: DataFrame, min_lines: int) -> DataFrame:
    """Each `doc` that repeats something, with its maximal `runs` among the filled lines."""
    matches = store(_extend_from_earliest(fingerprints, "fingerprint"))
    # A common line may first occur in other surroundings. The windows that its match leaves open are joined
    # again, now to the earliest position at which the fingerprint has the same neighbours.
    offset = F.col("offset")
    windows = matches.withColumn("offset", F.explode("offsets"))
    windows = windows.filter(
        (offset > F.col("left")) | (min_lines - 1 - offset > F.col("right"))
    )
    surroundings = F.slice("before", 1, offset), F.slice(
        "after", 1, min_lines - 1 - offset
    )
    setting = F.xxhash64("fingerprint", offset, *surroundings).alias("setting")
    rematched = _extend_from_earliest(
        windows.select(setting, "doc", "line", "before", "after"), "setting"
    )

    extended = ["doc", "line", "left", "right"]
    repeats = matches.select(extended).union(rematched.select(extended))
    repeats = repeats.filter(F.col("left") + 1 + F.col("right") >= min_lines)
    reach = span(F.col("line") - F.col("left"), F.col("line") + F.col("right") + 1)
    return repeats.groupBy("doc").agg(merge_spans(F.collect_set(reach)).alias("runs"))


def _extend_from_earliest(positions: DataFrame, key: str) -> DataFrame:
    """Each later position of a key, with how many lines agree with the earliest to the `left` and `right`."""
    place = _position_key()
    earliest = positions.groupBy(key).agg(
        F.min(F.struct(place.alias("place"), "before", "after")).alias("earliest"),
        F.count("*").alias("uses"),
    )
    later = positions.join(store(earliest.filter("uses > 1").drop("uses")), key).filter(
        place != F.col("earliest.place")
    )
    agreeing = {
        reach: _count_leading_true(
            F.zip_with(side, f"earliest.{side}", lambda own, other: own == other)
        )
        for reach, side in (("left", "before"), ("right", "after"))
    }
    return later.withColumns(agreeing).drop("earliest")


def _count_leading_true(flags: Column) -> Column:
    """How many flags are true before the first that is false or null."""
    settled = F.transform(flags, lambda flag: F.coalesce(flag, F.lit(False)))
    return (F.array_position(F.array_append(settled, False), False) - 1).cast("int")
