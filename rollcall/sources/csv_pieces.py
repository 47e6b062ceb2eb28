"""Split large CSV files into chunks small enough to store in a binary column.

Files are split at record boundaries, never at a quoted line break, and every chunk starts with the
header. Each chunk is therefore a standalone CSV file and can be read like any other.
"""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame

from rollcall.functions.literals import literal, to_named_columns
from rollcall.session import checkpoint, checkpoint_with_metrics
from rollcall.sources.blobs import FileRow, map_files, open_file
from rollcall.sources.delimited import CENSUS_CSV, RECORDS_BEFORE, CsvFormat

CHUNK_BYTES = 8 << 20
_CHUNKS_PER_TASK = 8
_FILE_OPEN_COST_BYTES = 128 << 10


def split_stream(
    stream: BinaryIO, csv: CsvFormat = CENSUS_CSV, piece_bytes: int = CHUNK_BYTES
) -> Iterator[bytes]:
    """Split a non-seekable stream, such as a ZIP member, into one or more chunks."""
    header, buffer = _read_header(stream, csv, piece_bytes)
    while block := stream.read(max(piece_bytes, len(buffer) - piece_bytes)):
        if end := re.match(_records_pattern(csv).encode(), buffer).end():
            yield header + buffer[:end]
        buffer = buffer[end:] + block
    yield header + buffer


def split_large_files(
    files_df: DataFrame, csv: CsvFormat = CENSUS_CSV, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Split each ``content`` larger than ``piece_bytes`` into chunks and repartition them.

    Only one chunk is decoded at a time, and smaller files are not shuffled. The ``records_before``
    offset preserves record numbering across chunks.
    """

    def match_length_sql(pattern: str, start: str, end: str | int) -> str:
        # Latin-1 maps each byte to one character, so this gives a byte length in any encoding.
        text = f"decode(substring(content, {start} + 1, {end} - {start}), 'ISO-8859-1')"
        return f"length(regexp_extract({text}, {literal('^' + pattern)}, 0))"

    size = "octet_length(content)"
    last_offset = "element_at(cuts, -1)"
    offsets_sql = f"""aggregate(
        filter(sequence({piece_bytes}, {size}, {piece_bytes}), reach -> header_bytes > 0),
        array(header_bytes),
        (cuts, reach) -> cuts || array({last_offset} + {match_length_sql(_records_pattern(csv), last_offset, "reach")}),
        cuts -> array_distinct(cuts) || array({size}))"""
    chunks_sql = """transform(
        slice(cuts, 2, size(cuts)),
        (cut, n) -> substring(content, 1, header_bytes)
                    || substring(content, cuts[n] + 1, cut - cuts[n]))"""
    record_count = (
        f"regexp_count(decode(piece, 'ISO-8859-1'), {literal(csv.record)}) - 1"
    )
    record_offset = f"aggregate(slice(records, 1, n), 0L, (sum, more) -> sum + more) AS {RECORDS_BEFORE}"
    passthrough = files_df.drop("content").columns
    chunks_df = (
        files_df.filter(f"{size} > {piece_bytes}")
        .select(
            "*",
            *to_named_columns(
                header_bytes=match_length_sql(_header_pattern(csv), "0", piece_bytes)
            ),
        )
        .select("*", *to_named_columns(cuts=offsets_sql))
        .select(*passthrough, *to_named_columns(pieces=chunks_sql))
        .select(
            "*",
            *to_named_columns(records=f"transform(pieces, piece -> {record_count})"),
        )
        .selectExpr(*passthrough, "records", "posexplode_outer(pieces) AS (n, content)")
        .repartition(*passthrough, "n")
        .selectExpr(*files_df.columns, record_offset)
    )
    small_files_df = files_df.filter(f"nvl({size}, 0) <= {piece_bytes}")
    return small_files_df.selectExpr("*", f"0L AS {RECORDS_BEFORE}").union(chunks_df)


def open_csv_headers(files_df: DataFrame, csv: CsvFormat = CENSUS_CSV) -> DataFrame:
    """Read each file's first record into ``content``, dropping ``path`` and ``n_bytes``."""

    def read_first_record(file: FileRow) -> Iterator[tuple[bytes]]:
        with open_file(file) as stream:
            header, remainder = _read_header(stream, csv, io.DEFAULT_BUFFER_SIZE)
        yield (header or remainder,)

    return map_files(files_df.drop("n_bytes"), read_first_record, "content binary")


def plan_spans(
    files_df: DataFrame, csv: CsvFormat = CENSUS_CSV, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Split files, given by ``path`` and ``n_bytes``, into byte spans from ``start`` to ``end``.

    The number of partitions scales with the total input size, so files can be arbitrarily large.
    """
    files_df, metrics = checkpoint_with_metrics(
        files_df,
        largest="nvl(max(n_bytes), 0)",
        work=f"nvl(sum(n_bytes + {_FILE_OPEN_COST_BYTES}), 1)",
    )
    num_chunks = math.ceil(metrics["work"] / CHUNK_BYTES)
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(min(num_chunks, parallelism), num_chunks // _CHUNKS_PER_TASK)
    if metrics["largest"] <= piece_bytes:
        return files_df.selectExpr("*", "0L AS start", "n_bytes AS end").repartition(
            num_tasks
        )
    distinct_df = files_df.selectExpr("path", "path AS file", "n_bytes").distinct()
    spans_df = files_df.join(
        _find_spans(distinct_df, csv, piece_bytes, num_tasks), "path"
    )
    return checkpoint(spans_df).repartition(num_tasks)


def read_span(span: FileRow, csv: CsvFormat = CENSUS_CSV) -> bytes:
    """Read the chunk described by one row of :func:`plan_spans`, with the header prepended."""
    with open_file(span) as stream:
        header, _ = _read_header(stream, csv, io.DEFAULT_BUFFER_SIZE)
        start = stream.seek(max(span["start"], len(header)))
        return header + stream.read(max(span["end"] - start, 0))


def extract_header(chunk: bytes, csv: CsvFormat = CENSUS_CSV) -> bytes:
    """Return the bytes through the first record's line terminator, or ``b""`` if it has none."""
    match = re.match(_header_pattern(csv).encode(), chunk)
    return match.group() if match else b""


def ends_inside_quotes(lines: bytes, csv: CsvFormat = CENSUS_CSV) -> bool:
    """Return whether ``lines``, starting at a record boundary, end inside a quoted field."""
    balanced_pattern = rf'(?:[^"]++|{csv.quoted_field}|{_literal_quote_pattern(csv)})*+'
    return not re.fullmatch(balanced_pattern.encode(), lines)


def _find_spans(
    files_df: DataFrame, csv: CsvFormat, piece_bytes: int, num_tasks: int
) -> DataFrame:
    """Return ``path``, ``start`` and ``end`` of record-aligned byte spans covering each file.

    A task cannot know whether its block of lines starts inside a quoted field, so it reports the
    final quote state for both cases. A running sum per file then resolves the actual state.
    """

    def scan_quote_states(block: FileRow) -> Iterator[tuple[int, bool, bool]]:
        with io.BufferedReader(open_file(block)) as stream:
            offsets = block["offset"], min(
                block["offset"] + piece_bytes, block["n_bytes"]
            )
            start, end = (_next_line_start(stream, offset) for offset in offsets)
            stream.seek(start)
            lines = stream.read(end - start)
        yield end, *(ends_inside_quotes(prefix + lines, csv) for prefix in (b"", b'"'))

    offsets_sql = (
        f"explode(sequence(0L, greatest(n_bytes - 1, 0), {piece_bytes}L)) AS offset"
    )
    blocks_df = files_df.selectExpr("*", offsets_sql).repartition(num_tasks)
    # When both cases agree, earlier blocks are irrelevant and the quote state resets. After that,
    # a block that would open a quote if it started outside one toggles the state; any other block
    # leaves it unchanged.
    reset_count = (
        "count_if(opens = stays_open) OVER (PARTITION BY file ORDER BY offset)"
    )
    toggle_count = (
        "count_if(opens) OVER (PARTITION BY file, fresh_starts ORDER BY offset)"
    )
    span_start = "lag(end, 1, 0) OVER (PARTITION BY file ORDER BY offset)"
    return (
        map_files(
            blocks_df,
            scan_quote_states,
            "end bigint, opens boolean, stays_open boolean",
        )
        .selectExpr("*", f"{reset_count} AS fresh_starts")
        .selectExpr("*", f"{toggle_count} AS toggles")
        .filter("toggles % 2 = 0 OR end = n_bytes")
        .selectExpr("file AS path", f"{span_start} AS start", "end")
    )


def _next_line_start(stream: BinaryIO, offset: int) -> int:
    return offset and stream.seek(offset - 1) + len(stream.readline())


def _read_header(
    stream: BinaryIO, csv: CsvFormat, read_size: int
) -> tuple[bytes, bytes]:
    """Return the newline-terminated header, if any, and the remaining bytes already read."""
    buffer = b""
    while block := stream.read(max(read_size, len(buffer))):
        buffer += block
        if header := extract_header(buffer, csv):
            return header, buffer[len(header) :]
    return b"", buffer


def _header_pattern(csv: CsvFormat) -> str:
    return rf"(?:\r?\n)*+{_record_pattern(csv)}"


def _records_pattern(csv: CsvFormat) -> str:
    return f"(?:{_record_pattern(csv)})*+"


def _record_pattern(csv: CsvFormat) -> str:
    return rf'(?:[^"\n]++|{csv.quoted_field}|{_literal_quote_pattern(csv)})*+\n'


def _literal_quote_pattern(csv: CsvFormat) -> str:
    return rf'(?<=[^{csv.separator_pattern}\n])"'
