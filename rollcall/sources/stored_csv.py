"""Read rows from stored CSV files, one byte span at a time, with Arrow's CSV reader.

Each task reads its own bytes and emits only the requested columns, so no text is shuffled or parsed
twice. The rows match those that :func:`rollcall.sources.delimited.scan_csv` parses from CSV text
stored in table cells.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from rollcall.functions.values import MISSING_TOKENS
from rollcall.sources.csv_pieces import extract_header, ends_inside_quotes, read_span
from rollcall.sources.delimited import CENSUS_CSV, CsvFormat

_SPAN_COLUMNS = ("path", "n_bytes", "start", "end")


def scan_spans(
    spans_df: DataFrame,
    columns: Sequence[str],
    aliases: Mapping[str, str] | None = None,
    csv: CsvFormat = CENSUS_CSV,
) -> DataFrame:
    """Read spans from ``plan_spans``, returning file metadata followed by string ``columns``."""
    metadata_fields = [
        field for field in spans_df.schema if field.name not in _SPAN_COLUMNS
    ]
    metadata_names = [field.name for field in metadata_fields]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span_idx, span in enumerate(batch.to_pylist()):
                for rows in parse_chunk(
                    read_span(span, csv), columns, aliases or {}, csv
                ):
                    meta = [
                        pa.repeat(batch[name][span_idx], len(rows))
                        for name in metadata_names
                    ]
                    yield pa.record_batch(
                        [*meta, *rows.columns], names=[*metadata_names, *columns]
                    )

    string_fields = [StructField(column, StringType()) for column in columns]
    return spans_df.mapInArrow(
        scan_partition, StructType([*metadata_fields, *string_fields])
    )


def parse_chunk(
    chunk: bytes,
    columns: Sequence[str],
    aliases: Mapping[str, str],
    csv: CsvFormat = CENSUS_CSV,
) -> list[pa.RecordBatch]:
    """Parse a CSV chunk that starts with a header into record batches.

    Rows with too many fields are skipped, and rows with too few are padded.
    """
    chunk = _normalize_quoting(chunk, csv) + b"\n"
    if not (header := extract_header(chunk, csv).decode(csv.encoding)):
        return []
    padded_rows: list[str] = []

    def on_invalid_row(row: arrow_csv.InvalidRow) -> str:
        if (missing_count := row.expected_columns - row.actual_columns) > 0:
            padded_rows.append(f"{row.text}{csv.separator * missing_count}\n")
        return "skip"

    def read(
        text: str, names: Sequence[str] = (), **convert_options: object
    ) -> pa.Table:
        encoded = text.encode()
        return arrow_csv.read_csv(
            pa.BufferReader(encoded),
            arrow_csv.ReadOptions(
                use_threads=False, block_size=len(encoded), column_names=names
            ),
            arrow_csv.ParseOptions(
                delimiter=csv.separator,
                newlines_in_values=True,
                invalid_row_handler=on_invalid_row,
            ),
            arrow_csv.ConvertOptions(**convert_options),
        )

    header_names = (name.strip().lower() for name in read(header).column_names)
    names = [aliases.get(name, name) for name in header_names]
    columns_by_index = {
        names.index(column): column for column in columns if column in names
    }

    def parse_rows(text: str) -> list[pa.RecordBatch]:
        table = read(
            text,
            [columns_by_index.get(index, f" {index}") for index in range(len(names))],
            include_columns=columns,
            include_missing_columns=True,
            column_types=dict.fromkeys(columns, pa.string()),
            null_values=MISSING_TOKENS,
            strings_can_be_null=True,
        )
        return table[1:].to_batches()

    batches = parse_rows(chunk.decode(csv.encoding))
    return (
        batches + parse_rows("".join([header, *padded_rows]))
        if padded_rows
        else batches
    )


def _normalize_quoting(chunk: bytes, csv: CsvFormat) -> bytes:
    """Quote unquoted fields if the chunk has a lone CR or unclosed quote, which Arrow misparses."""
    if not re.search(rb"\r(?!\n)", chunk) and not ends_inside_quotes(chunk, csv):
        return chunk
    field_char = rf"(?:[^{csv.separator_pattern}\r\n]|\r(?!\n))"

    def quote_field(match: re.Match[bytes]) -> bytes:
        return (
            match[0]
            if match[0] == match[1]
            else b'"%b"' % match[0].replace(b'"', b'""')
        )

    return re.sub(
        rf"({csv.quoted_field}){field_char}*+|{field_char}++".encode(),
        quote_field,
        chunk,
    )
