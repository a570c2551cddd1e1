"""Split CSV files into pieces of bounded size that can be parsed independently.

Spark can split a file only at line boundaries, and a task cannot know whether its first line continues a quoted
field. Lines are therefore grouped into chunks, which are materialized once with metadata for both cases. A pass
over each file's metadata, which is tiny, then determines each chunk's initial quote state and record offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachyard.functions import csv_text
from coachyard.session import overridden
from coachyard.sources.files import small_file_settings
from coachyard.sources.scratch import materialize

LINES_PER_PIECE = 5000
# Maximum characters a quoted record may extend past its chunk. Only a stray quote exceeds this, failing its file.
MOST_CARRIED_CHARS = 2**22
# Parquet is read in batches of thousands of rows, so limit each file to a few of these large rows.
PIECES_PER_SCRATCH_FILE = 64

_HEADER_CHUNK = 0


def split_into_pieces(
    lines: DataFrame, files: DataFrame, lines_per_piece: int
) -> DataFrame:
    """Split a text scan with a `file_id` into pieces with `content` (header included) and a `records_before` offset.

    Each file in `files` yields at least one piece. `runs_away` flags a piece whose last record was too long to
    reassemble. A chunk containing a whole file is used as is, so offsets are computed only for partial chunks.
    """
    chunks = _build_chunks(lines, lines_per_piece)
    partial_chunks = chunks.filter("NOT is_whole").drop("text")
    remaining_files = files.join(chunks.filter("is_whole"), "file_id", "left_anti")
    offsets = materialize(
        _places(partial_chunks.unionByName(remaining_files, allowMissingColumns=True))
    )
    chunks_with_offsets = chunks.select("file_id", "chunk", "is_whole", "text").join(
        offsets, ["file_id", "chunk"], "left"
    )
    continuations = materialize(_chunk_continuations(chunks_with_offsets))
    headers = continuations.filter(f"number = {_HEADER_CHUNK}").select(
        "file_id", csv_text.first_record("rest").alias("header")
    )
    pieces = (
        chunks_with_offsets.filter("is_whole OR (records > 0 AND cut < size)")
        .withColumn("own", F.expr("IF(cut > 0, substr(text, cut + 1), text)"))
        .join(continuations, ["file_id", "number"], "left")
        .join(headers, "file_id", "left")
        .selectExpr(
            "file_id",
            "concat_ws('', IF(seen > 0, header || char(10), NULL), own, rest) AS content",
            "greatest(seen - 1, 0) AS records_before",
            "false AS runs_away",
        )
    )
    return pieces.union(
        offsets.filter("is_blank OR runs_away").selectExpr(
            "file_id", "''", "0L", "runs_away"
        )
    )


def _build_chunks(lines: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Group consecutive lines into chunks, with metadata for starting either `outside` or `inside` quotes.

    When starting inside quotes, `closes` indicates whether the quoted field ends in this chunk, and `overhang` is
    the number of characters belonging to the unfinished record. A file's first chunk cannot start inside quotes,
    and a quote left open by its last chunk is never closed, so both checks are skipped. A chunk containing an
    entire file is flagged `is_whole` and gets no metadata.
    """
    numbered_lines = lines.selectExpr(
        "file_id",
        "_metadata.file_block_start AS block",
        "_metadata.file_block_start + _metadata.file_block_length = _metadata.file_size AS in_last_block",
        "monotonically_increasing_id() AS line",
        "concat(value, char(10)) AS text",
    )
    chunk_key = F.expr(f"struct(block, line DIV {lines_per_chunk} AS run)").alias(
        "chunk"
    )
    # A chunk starts or ends mid-run only at a block boundary. One that aligns with a run boundary goes undetected.
    chunks = numbered_lines.groupBy("file_id", chunk_key).agg(
        _concat_in_order("text", "line").alias("text"),
        F.expr(f"max(block) = 0 AND min(line) % {lines_per_chunk} > 0 AS surely_first"),
        F.expr(
            f"any(in_last_block) AND (max(line) + 1) % {lines_per_chunk} > 0 AS surely_last"
        ),
    )
    chunks = chunks.withColumn("is_whole", F.expr("surely_first AND surely_last"))

    partial_text = F.when(~F.col("is_whole"), F.col("text"))
    quote_prefixed_text = F.when(~F.col("surely_first"), F.concat(F.lit('"'), "text"))
    metadata_columns = {
        "size": F.length(partial_text),
        "outside": _quote_state(partial_text, continued=0),
        "inside": _quote_state(quote_prefixed_text, continued=1),
        "closes": csv_text.has_closing_quote(quote_prefixed_text),
        "overhang": F.coalesce(
            csv_text.end_of_first_record(quote_prefixed_text) - 1,
            F.length(partial_text),
        ),
    }
    chunks = chunks.withColumns(metadata_columns).drop("surely_first", "surely_last")
    with overridden(lines.sparkSession, small_file_settings(lines.sparkSession)):
        return materialize(chunks, rows_per_file=PIECES_PER_SCRATCH_FILE)


def _quote_state(text: Column, continued: int) -> Column:
    """Return whether `text` ends inside quotes (`opens`), and its record counts with and without a later closing quote.

    The counts exclude `continued` records, which started in an earlier chunk.
    """
    ends_in_quotes = ~F.col("surely_last") & csv_text.ends_in_quotes(text)
    return F.struct(
        ends_in_quotes.alias("opens"),
        F.when(
            ends_in_quotes,
            csv_text.count_records(F.concat(text, F.lit('"'))) - continued,
        ).alias("if_closed"),
        (csv_text.count_records(text) - continued).alias("otherwise"),
    )


def _places(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's position (`number`), record count (`records`) and record offset (`seen`).

    `cut` is the length of the prefix that continues a record from an earlier chunk, identified by `owner`.

    A chunk either preserves the quote state, toggles it, or resets it regardless of its initial state. The state is
    therefore the parity of the `outside.opens` count since the last reset. An unclosed quote is treated as a literal.
    """
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("chunk")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        chunks.withColumn("number", F.row_number().over(ordered_window))
        .withColumn("flips", F.count_if("outside.opens").over(preceding_window))
        .withColumn(
            "settled",
            F.zeroifnull(
                F.max(F.expr("IF(outside.opens = inside.opens, flips, 0)")).over(
                    preceding_window
                )
            ),
        )
        .withColumn(
            "last_closing", F.max(F.expr("IF(closes, number, 0)")).over(file_window)
        )
        .withColumn(
            "cut",
            F.expr(
                "IF((flips - settled) % 2 = 1 AND number <= last_closing, overhang, 0)"
            ),
        )
        .withColumn("read", F.expr("IF(cut > 0, inside, outside)"))
        .withColumn(
            "records",
            F.expr(
                "IF(read.opens AND number < last_closing, read.if_closed, read.otherwise)"
            ),
        )
        .withColumn("seen", F.zeroifnull(F.sum("records").over(preceding_window)))
        .withColumn("in_file", F.zeroifnull(F.sum("records").over(file_window)))
        .withColumn(
            "owner",
            F.max(F.expr("IF(cut < size, number, NULL)")).over(preceding_window),
        )
        .withColumn(
            "carried", F.sum("cut").over(Window.partitionBy("file_id", "owner"))
        )
        .selectExpr(
            *("file_id", "chunk", "number", "size", "cut", "owner", "records", "seen"),
            "seen = 0 AND records BETWEEN 1 AND in_file - 1 AS lends_header",
            "in_file = 0 AND number = 1 AS is_blank",
            f"carried > {MOST_CARRIED_CHARS} AS runs_away",
        )
    )


def _chunk_continuations(chunks_with_offsets: DataFrame) -> DataFrame:
    """Return the continuation (`rest`) of each chunk's last record, keyed by `file_id` and chunk `number`.

    The row numbered `_HEADER_CHUNK` holds text that starts with the file's header.
    """
    continuation_text = F.expr("IF(cut > 0 AND NOT runs_away, left(text, cut), NULL)")
    header_start = F.when(
        F.col("records") > 1, csv_text.first_record("text")
    ).otherwise(F.col("text"))
    header_fragment = F.when(F.col("lends_header"), header_start).when(
        F.col("seen") == 1, continuation_text
    )
    fragments = chunks_with_offsets.filter("cut > 0 OR lends_header").select(
        "file_id",
        "chunk",
        F.stack(
            F.lit(2), "owner", continuation_text, F.lit(_HEADER_CHUNK), header_fragment
        ).alias("number", "text"),
    )
    return (
        fragments.dropna()
        .groupBy("file_id", "number")
        .agg(_concat_in_order("text", "chunk").alias("rest"))
    )


def _concat_in_order(text: str, order_by: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, text))).getField(text), ""
    )
