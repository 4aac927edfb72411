"""Split large CSV files at record boundaries so multiple tasks can read one file in parallel.

Spark can only split CSV files without multiline fields. Here a first pass identifies the line breaks that end
records, following Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics", 2019. It also
detects malformed quoting, so an unclosed quote does not turn the rest of the file into a single split.
"""

from __future__ import annotations

import codecs
import functools
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.columns import schema_with
from feedloom.operators.joins import get_shuffle_partitions
from feedloom.sources.storage import Batches, ReadRange

# A record much larger than this would not fit in task memory, so its file is reported as malformed.
LONGEST_RECORD_BYTES = 128 << 20

# The comma in these patterns is a separator placeholder. A quote opens a quoted field only at the start of a field.
_OPEN_FIELD = rb'"(?:[^"]++|"")*+'
_QUOTE = rb'(?<![^,\r\n])%b"(?![^,\r\n])|(?<=[^,\r\n])"' % _OPEN_FIELD
_WELL_QUOTED = rb'(?:[^"]++|%b)*+' % _QUOTE
_REST_OF_RECORD = rb'(?:[^"\r\n]++|%b|(?<=[\r\n])[\r\n])*+[\r\n]' % _QUOTE

# A chunk must not start immediately after a quote or inside a multibyte character.
_CHUNK_BOUNDARY = re.compile(rb'[^"](?=[^\x80-\xbf])|[\x80-\xbf]{4}')
_LOOKAHEAD_BYTES = 1 << 16

# Per-chunk scan results. The first record end and final ``state`` depend on whether the chunk starts inside quotes.
_CHUNK_SCAN_FIELDS = {
    "separator": "string",
    "is_utf8": "boolean",
    "chunk_end": "bigint",
    "record_end_if_outside": "bigint",
    "state_if_outside": "string",
    "record_end_if_inside": "bigint",
    "state_if_inside": "string",
}
_NO_END = -1


def split_files(
    files: DataFrame,
    connect: Callable[[], ReadRange],
    split_bytes: int,
    *,
    semicolons: bool = False,
) -> DataFrame:
    """Expand each file into one row per split of about ``split_bytes``, adding ``start`` and ``body``.

    The file's header is prepended to each split's records, so every body is a standalone CSV file.
    ``is_utf8`` applies to the whole file. Splitting stops at the first split with ``damage`` (``bad_quoting`` or
    ``oversized_record``), which contains the records before the error followed by a stub with malformed quoting.
    With ``semicolons``, the file's ``separator`` is a semicolon if its header has more semicolons than commas.
    """
    n_partitions = get_shuffle_partitions(files.sparkSession)
    n_chunks = F.greatest(F.ceil(F.col("n_bytes") / split_bytes), F.lit(1))
    chunks_df = files.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1))
    ).repartition(n_partitions)
    scan = functools.partial(_scan_chunks, connect, split_bytes, semicolons)
    ranges_df = _record_ranges(
        chunks_df.mapInArrow(scan, schema_with(chunks_df, _CHUNK_SCAN_FIELDS)),
        split_bytes,
    )
    ranges_df = ranges_df.select(
        *files.columns, "start", "end", "header_end", "separator", "is_utf8", "damage"
    )
    read = functools.partial(_read_splits, connect)
    splits_df = ranges_df.repartition(n_partitions).mapInArrow(
        read, schema_with(ranges_df, {"body": "binary"})
    )
    return splits_df.drop("end", "header_end", *([] if semicolons else ["separator"]))


def _record_ranges(scan_df: DataFrame, split_bytes: int) -> DataFrame:
    """Resolve initial quote states and compute split ranges, using windows over one small row per chunk."""
    file_window = Window.partitionBy("file_path")
    ordered_window = file_window.orderBy("chunk")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    # A chunk either resets the quote state to a known value, preserves it or flips it. It is irrelevant after an error.
    if_outside = F.col("state_if_outside")
    if_inside = F.col("state_if_inside")
    resets_state = (
        (if_outside == if_inside) | (if_outside == "damaged") | (if_inside == "damaged")
    )
    opens_quote = (
        F.when(if_outside == "damaged", if_inside).otherwise(if_outside) == "inside"
    )
    since_reset_window = Window.partitionBy("file_path", "n_settled").orderBy("chunk")

    def resolve_field(field: str) -> Column:
        return F.when(F.col("begins_inside"), F.col(f"{field}_if_inside")).otherwise(
            F.col(f"{field}_if_outside")
        )

    # A quoting error comes after its chunk's first record end, if any, so it falls in the last split started.
    chunks_df = (
        scan_df.withColumn("n_settled", F.count_if(resets_state).over(ordered_window))
        .withColumn(
            "ends_inside", F.count_if(opens_quote).over(since_reset_window) % 2 == 1
        )
        .withColumn(
            "begins_inside", F.lag("ends_inside", default=False).over(ordered_window)
        )
        .withColumn("damaged", resolve_field("state") == "damaged")
        .withColumn("record_end", F.nullif(resolve_field("record_end"), F.lit(_NO_END)))
        .withColumns(
            {
                "n_damaged": F.count_if("damaged").over(preceding_window),
                "is_utf8": F.bool_and("is_utf8").over(file_window),
            }
        )
        .filter("n_damaged = 0")
        .withColumns(
            {
                "header_end": F.min("record_end").over(file_window),
                "damaged": F.bool_or("damaged").over(file_window),
            }
        )
    )
    end = F.coalesce("next_start", "n_bytes")
    split_error = F.when(
        F.col("damaged") & F.col("next_start").isNull(), "bad_quoting"
    ).when(
        end - F.col("start") > split_bytes + LONGEST_RECORD_BYTES, "oversized_record"
    )
    return (
        chunks_df.withColumn(
            "start", F.when(F.col("chunk") == 0, 0).otherwise(F.col("record_end"))
        )
        .filter("chunk = 0 OR start < n_bytes")
        .withColumn("next_start", F.lead("start").over(ordered_window))
        .withColumn("damage", split_error)
        .withColumn("n_damaged", F.count("damage").over(preceding_window))
        .filter("n_damaged = 0")
        .withColumn(
            "end", F.when(F.col("damage").isNull(), end).otherwise(F.col("chunk_end"))
        )
    )


def _scan_chunks(
    connect: Callable[[], ReadRange],
    chunk_bytes: int,
    semicolons: bool,
    batches: Batches,
) -> Batches:
    read_range = connect()
    for batch in filter(len, batches):
        scan_results = []
        for path, size, chunk in zip(
            *(batch[name].to_pylist() for name in ("file_path", "n_bytes", "chunk"))
        ):
            read = functools.partial(_read_clamped_range, read_range, path, size)
            begin, end = (
                _find_chunk_boundary(read, size, index * chunk_bytes)
                for index in (chunk, chunk + 1)
            )
            scan_results.append(
                _scan_chunk(
                    read,
                    begin,
                    end,
                    end == size,
                    _separator(read) if semicolons else b",",
                )
            )
        for name, values in zip(_CHUNK_SCAN_FIELDS, zip(*scan_results)):
            batch = batch.append_column(name, pa.array(values))
        yield batch


def _scan_chunk(
    read: Callable[[int, int], bytes],
    begin: int,
    end: int,
    is_last: bool,
    separator: bytes,
) -> tuple:
    """Scan a chunk and return its values for :data:`_CHUNK_SCAN_FIELDS`."""
    content = read(begin, end)
    previous_byte = b"\n" if begin == _content_start(read) else read(begin - 1, begin)
    templates = _REST_OF_RECORD, _WELL_QUOTED, _OPEN_FIELD
    patterns = (re.compile(template.replace(b",", separator)) for template in templates)
    rest_of_record, well_quoted, open_field = patterns

    def scan_with_prefix(prefix: bytes) -> tuple[int, str]:
        text = prefix + content
        record_match = rest_of_record.match(text, 1)
        valid_end = well_quoted.match(text, 1).end()
        in_quotes = not is_last and open_field.fullmatch(text, valid_end)
        state = (
            "outside"
            if valid_end == len(text)
            else "inside" if in_quotes else "damaged"
        )
        return (
            begin + record_match.end() - len(prefix) if record_match else _NO_END
        ), state

    return (
        separator.decode(),
        _is_utf8(content),
        end,
        *scan_with_prefix(previous_byte),
        *scan_with_prefix(b'\n"'),
    )


def _find_chunk_boundary(
    read: Callable[[int, int], bytes], size: int, offset: int
) -> int:
    """Find the first valid chunk boundary at or after ``offset`` bytes into the content, excluding any BOM."""
    if not offset:
        return _content_start(read)
    for position in range(_content_start(read) + offset - 1, size, _LOOKAHEAD_BYTES):
        if boundary := _CHUNK_BOUNDARY.search(
            read(position, position + _LOOKAHEAD_BYTES + 4)
        ):
            return position + boundary.end()
    return size


def _content_start(read: Callable[[int, int], bytes]) -> int:
    return (
        len(codecs.BOM_UTF8) if read(0, len(codecs.BOM_UTF8)) == codecs.BOM_UTF8 else 0
    )


def _separator(read: Callable[[int, int], bytes]) -> bytes:
    line = re.match(
        rb"[\r\n]*([^\r\n]*)", read(_content_start(read), _LOOKAHEAD_BYTES)
    )[1]
    return b";" if line.count(b";") > line.count(b",") else b","


def _is_utf8(content: bytes) -> bool:
    try:
        content.decode()
    except UnicodeDecodeError:
        return False
    return True


def _read_clamped_range(
    read_range: ReadRange, path: str, size: int, begin: int, end: int
) -> bytes:
    return read_range(path, min(begin, size), min(end, size))


def _read_splits(connect: Callable[[], ReadRange], batches: Batches) -> Batches:
    read_range = connect()
    for batch in batches:
        for index, split in enumerate(batch.to_pylist()):
            header = (
                read_range(split["file_path"], 0, split["header_end"])
                if split["start"]
                else b""
            )
            records = read_range(split["file_path"], split["start"], split["end"])
            # The stub makes the last record malformed, whether the split ends inside or outside quotes.
            stub = f'{split["separator"]}"x'.encode() if split["damage"] else b""
            yield batch.slice(index, 1).append_column(
                "body", pa.array([header + records + stub])
            )
