"""Test that stored CSV files parse like the same bytes in a binary column. Inputs are synthetic."""

from random import Random

import pyarrow as pa
import pytest

from rollcall.sources.blobs import list_files
from rollcall.sources.csv_pieces import plan_spans
from rollcall.sources.delimited import scan_csv
from rollcall.sources.stored_csv import parse_chunk, scan_spans
from tests.helpers import count_rows

COLUMNS, ALIASES = ["a", "b", "c"], {"old": "b"}
HEADER_NAMES = ["a", " A ", '"b"', "OLD", "c", "extra", ""]
FIELD_VALUES = [
    "1",
    "007",
    "",
    "é",
    " ",
    "NA",
    '"NA"',
    '""',
    '5" tall',
    "x\ry",
    '"x;\r\n""y"',
    '"\n\n"',
]


def drifting_file(seed):
    rng = Random(seed)
    records = [rng.choices(HEADER_NAMES, k=rng.randint(1, 5))]
    records += [rng.choices(FIELD_VALUES, k=rng.randint(0, 6)) for _ in range(seed % 9)]
    text = "".join(";".join(record) + rng.choice(["\n", "\r\n"]) for record in records)
    return (text if seed % 2 else text.rstrip("\r\n")).encode("latin-1")


@pytest.mark.parametrize("piece_bytes", [16, 1 << 20])
def test_scan_spans_matches_scan_csv(spark, tmp_path, piece_bytes):
    contents = [b"", b"\n\r\n", b"a", b"\r", *map(drifting_file, range(200))]
    for file_id, content in enumerate(contents):
        (tmp_path / f"file_{file_id}").write_bytes(content)
    file_id_expr = "bigint(substring_index(path, '_', -1)) AS file_id"
    files_df = list_files(spark, str(tmp_path)).selectExpr(
        file_id_expr, "path", "n_bytes"
    )
    binary_df = spark.createDataFrame(
        pa.table({"file_id": range(len(contents)), "content": contents})
    )

    expected = count_rows(scan_csv(binary_df, COLUMNS, ALIASES))
    assert expected.total() > 200
    spans_df = plan_spans(files_df, piece_bytes=piece_bytes)
    assert count_rows(scan_spans(spans_df, COLUMNS, ALIASES)) == expected


def test_unterminated_quote_does_not_drop_rows():
    batches = parse_chunk(b'a;b\n1;"open\n2;y\n3', ["a", "b"], {})
    rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert rows == [("1", '"open'), ("2", "y"), ("3", None)]
