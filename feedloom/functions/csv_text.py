"""Parse CSV text stored in a column into records and fields.

``from_csv`` parses a single record against a known schema and silently repairs malformed quoting. A
downloaded payload has multiple records and its own header, and must be rejected if its quoting is malformed.

In this dialect, records end with LF, CRLF or CR, and empty lines are skipped. A field that starts with a
quote extends to the closing quote, with embedded quotes escaped by doubling. Quotes elsewhere are literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The comma is a placeholder for the separator. None of these patterns backtrack.
_QUOTED = r'"(?:(?>[^"]+)|"")*+"'
_RECORD = (
    rf'(?:(?>[^"\r\n]+)|(?<![^,\r\n]){_QUOTED}(?![^,\r\n])|(?<=[^,\r\n])")++(?![^\r\n])'
)
_MALFORMED_TAIL = r"[^\r\n](?s:.*)"
_SEPARATOR_AND_FIELD = rf",({_QUOTED}|[^,]*)"


def split_records(text: Column, separator: Column) -> Column:
    """Split text into records. The first malformed record and all text after it form the last element."""
    return F.regexp_extract_all(
        text, _build_pattern(f"{_RECORD}|{_MALFORMED_TAIL}", separator), 0
    )


def is_malformed_record(record: Column, separator: Column) -> Column:
    """Check whether a record has an unclosed quote or text immediately after a closing quote."""
    return ~F.rlike(record, _build_pattern(rf"\A{_RECORD}\z", separator))


def split_fields(record: Column, separator: Column) -> Column:
    """Split a record into fields and unquote them, preserving whitespace."""
    fields = F.regexp_extract_all(
        F.concat(separator, record), _build_pattern(_SEPARATOR_AND_FIELD, separator), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, separator)
    )


def detect_separator(text: Column) -> Column:
    """Return ``;`` if the first non-empty line has more semicolons than commas, otherwise ``,``."""
    first_line = F.regexp_extract(text, r"[^\r\n]+", 0)
    return F.when(
        F.regexp_count(first_line, F.lit(";")) > F.regexp_count(first_line, F.lit(",")),
        ";",
    ).otherwise(",")


def _unquote(field: Column) -> Column:
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _build_pattern(template: str, separator: Column) -> Column:
    return F.replace(F.lit(template), F.lit(","), separator)
