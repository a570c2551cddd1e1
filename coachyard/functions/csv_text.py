"""CSV parsing for feed files: fields are `;`-delimited and quoted with `"` if they contain `;`, `"` or a line break.

A quote opens a quoted field only at the start of the field. Anywhere else, or if unclosed, it is a literal character.
Lines end in LF or CRLF, and empty lines are skipped. The patterns never backtrack, so input of any length is safe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_RECORD = rf'(?:[^"\r\n]++|(?<![^;\n])"{_QUOTED_TEXT}"|"|\r(?!\n))++'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+[^;]*+'
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^;\n]*+'


def strip_byte_order_mark(text: str) -> Column:
    return F.expr(
        f"IF(startswith({text}, '{BYTE_ORDER_MARK}'), substr({text}, 2), {text})"
    )


def records(text: str) -> Column:
    """Split CSV text into an array of records, without line terminators."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def count_records(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_RECORD))


def first_record(text: str) -> Column:
    """Return the first CSV record, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD))


def fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Most records have no quotes and need only a plain split."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(";")), F.lit(f"({_FIELD});"), 1
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ";"))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    unquoted = F.replace(
        F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def ends_in_quotes(lines: Column) -> Column:
    """Check whether a block of complete lines ends inside a quoted field."""
    return lines.rlike(rf'\A(?:{_CLOSED_FIELD}[;\n])*+"')


def has_closing_quote(lines: Column) -> Column:
    """Check whether the opening quote at the start of `lines` has a matching closing quote."""
    return lines.rlike(rf'\A"{_QUOTED_TEXT}"')


def end_of_first_record(lines: Column) -> Column:
    """Return the position of the first record's terminating newline, or null if the record is incomplete."""
    return F.length(
        F.regexp_substr(lines, F.lit(rf"\A(?:{_CLOSED_FIELD};)*+{_CLOSED_FIELD}\n"))
    )
