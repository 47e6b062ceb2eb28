"""Tests for CSV, ZIP, HTML and JDBC sources. All inputs, including corrupt ones, are synthetic."""

import io
import zipfile
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from rollcall.census import TABLES
from rollcall.plans import releases
from rollcall.sources import archives, delimited, jdbc
from rollcall.sources.blobs import list_files
from rollcall.sources.csv_pieces import (
    split_large_files,
    split_stream,
    plan_spans,
    read_span,
)
from rollcall.sources.dataset import Dataset
from rollcall.sources.links import extract_links
from tests.brute_force import records
from tests.helpers import count_rows, get_physical_plan, build_zip

RELEASE_FILES = {
    "../../Tabela_Escola.csv": "no_entidade\r\nSão José\r\n".encode("latin-1"),
    "leia-me.txt": b"not wanted",
    "turmas.csv": b"qt_tur_bas\n1\n",
    "matricula_sul.csv": b"qt_mat_bas\n20\n",
    "matricula_leste.csv": b"qt_mat_bas\n30\n",
}


def files(spark, *contents):
    columns = {
        "archive_id": range(len(contents)),
        "content": pa.array(contents, pa.binary()),
    }
    return spark.createDataFrame(pa.table(columns))


def test_scan_csv_handles_malformed_input(spark):
    expected_by_line = {
        " k ;Name;v;V": None,
        "1;São;5;x": ("1", "São", "5"),
        "2;short": ("2", "short", None),
        "3;long;6;x;extra": None,
        "": None,
        "4;NA;": ("4", None, None),
        '5;"a;b";""': ("5", "a;b", None),
        '6;"x""y";007': ("6", 'x"y', "007"),
        "7; ;8": ("7", " ", "8"),
        "8;trail;9;x;": None,
        '9;"p\r\n\r\nq"': ("9", "p\r\n\r\nq", None),
        '10;5" de maio;a""b': ("10", '5" de maio', 'a""b'),
        "11;a\rb;\x85": ("11", "a\rb", "\x85"),
        " ": (" ", None, None),
    }
    content = "\r\n".join(expected_by_line).encode("latin-1")
    df = delimited.scan_csv(
        files(spark, content, None, b"", b"k\n"), ["k", "name", "v"]
    )
    assert count_rows(df, "k", "name", "v") == Counter(
        filter(None, expected_by_line.values())
    )


def test_scan_csv_supports_custom_delimiter_encoding_and_aliases(spark):
    content = 'ID|name\n1|"é|;"\n2|b;c\n'.encode()
    pipe_format = delimited.CsvFormat("|", "UTF-8")
    df = delimited.scan_csv(
        files(spark, content), ["k", "name"], {"id": "k"}, pipe_format
    )
    assert count_rows(df, "k", "name") == {("1", "é|;"): 1, ("2", "b;c"): 1}


def test_chunked_read_preserves_record_numbers_and_long_fields(spark):
    long_field = '"' + 'x""\n' * 100_000 + '"'
    content = "\n".join(["n", *map(str, range(1, 6001)), f"6001;{long_field}"]).encode()
    df = delimited.read_records(
        split_large_files(files(spark, content), piece_bytes=5000)
    )
    summary_df = df.selectExpr(
        "count_if(fields[0] = record_no)", "max(length(get(fields, 1)))"
    )
    assert tuple(summary_df.first()) == (6001, 300_000)


@hypothesis_settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(["a", ";", "\n", "\r\n", '"', ';"x\n""y";'])),
    st.integers(1, 12),
)
def test_split_stream_keeps_all_records_intact(tokens, piece_bytes):
    content = "".join(tokens).encode()
    chunks = [
        records(chunk)
        for chunk in split_stream(io.BytesIO(content), piece_bytes=piece_bytes)
    ]
    assert chunks and all(chunk[:1] == records(content)[:1] for chunk in chunks)
    assert [record for chunk in chunks for record in chunk[1:]] == records(content)[1:]


@pytest.mark.parametrize("piece_bytes", [7, 64])
def test_byte_range_reads_handle_quoting_edge_cases(spark, tmp_path, piece_bytes):
    long_value = '"x\n' + "y" * 99 + '"'
    values = [
        '"a\n\n1;looks like a row\n"',
        '5" tall',
        '"\n"',
        '"\n"";""\n;"',
        "plain",
        long_value,
    ]
    content = "\n\nk;v\n" + "\n".join(
        f"{k};{values[k % len(values)]}" for k in range(60)
    )
    (tmp_path / "big+ 100%.csv").write_text(content)
    (tmp_path / "empty.csv").touch()
    files_df = list_files(spark, f"{tmp_path}/*.csv").select("path", "n_bytes")
    spans_df = plan_spans(files_df, piece_bytes=piece_bytes)
    chunks = [read_span(span) for span in spans_df.toArrow().to_pylist()]

    assert chunks.count(b"") == 1 and len(chunks) > 10
    assert {tuple(records(chunk)[0]) for chunk in chunks if chunk} == {("k", "v")}
    actual = sorted(record for chunk in chunks for record in records(chunk)[1:])
    assert actual == sorted(records(content.encode())[1:])


@pytest.mark.parametrize("piece_bytes", [3, 11])
def test_split_large_files_preserves_records_and_record_numbers(spark, piece_bytes):
    rng = Random(1)
    tokens = ["é", ";", "\n", "\r\n", ';"x\n""y";']
    contents = [
        "".join(rng.choices(tokens, k=n % 30)).encode("latin-1") for n in range(300)
    ]
    files_df = files(spark, None, *contents)
    chunks_df = split_large_files(files_df, piece_bytes=piece_bytes)
    assert chunks_df.count() > 400
    assert sorted(
        delimited.read_records(chunks_df).drop("records_before").collect()
    ) == sorted(delimited.read_records(files_df).collect())


def test_extraction_writes_only_routed_members_of_valid_archives(spark, tmp_path):
    incomplete = build_zip({"turmas.csv": b"x"})
    bad_checksum = build_zip(RELEASE_FILES, zipfile.ZIP_STORED).replace(
        b"\n20\n", b"\n99\n"
    )
    zips_df = files(
        spark,
        build_zip(RELEASE_FILES),
        incomplete,
        bad_checksum,
        build_zip(RELEASE_FILES)[:100],
    )
    result_df = archives.extract_routed(zips_df, TABLES, str(tmp_path / "a" / "b"))

    expected = {
        (0, "ok"): 3,
        (1, "incomplete"): 1,
        (2, "unreadable"): 1,
        (3, "unreadable"): 1,
    }
    assert count_rows(result_df, "archive_id", "status") == expected
    written = {
        f.relative_to(tmp_path): f.read_bytes()
        for f in tmp_path.rglob("*")
        if f.is_file()
    }
    assert written == {
        Path("a/b/escolas/0.csv"): RELEASE_FILES["../../Tabela_Escola.csv"],
        Path("a/b/turmas/0.csv"): RELEASE_FILES["turmas.csv"],
        Path("a/b/matriculas/0.csv"): RELEASE_FILES["matricula_sul.csv"],
    }


def test_unpack_decompresses_only_routed_members_and_marks_corrupt_ones_unreadable(
    spark,
):
    valid_zip = build_zip(RELEASE_FILES, zipfile.ZIP_STORED)
    zips_df = files(
        spark,
        valid_zip.replace(b"\n30\n", b"\n99\n"),
        valid_zip.replace(b"\n20\n", b"\n99\n"),
    )
    unreadable_df = archives.unpack_routed(zips_df, TABLES).filter(
        f"NOT {delimited.HAS_RECORDS}"
    )
    assert count_rows(unreadable_df, "archive_id", "table_name") == {
        (1, "matriculas"): 1
    }


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_decompression_failure_does_not_affect_other_archives(spark, method):
    valid_zip = build_zip(RELEASE_FILES, method)
    start = valid_zip.index(b"turmas.csv") + len("turmas.csv")
    zips_df = files(
        spark, valid_zip[: start + 4] + b"\xff" * 8 + valid_zip[start + 12 :], valid_zip
    )
    unreadable_df = archives.unpack_routed(zips_df, TABLES).filter(
        f"NOT {delimited.HAS_RECORDS}"
    )
    assert count_rows(unreadable_df, "archive_id", "table_name") == {(0, "turmas"): 1}
    assert count_rows(archives.fingerprint(zips_df, TABLES), "archive_id") == {(1,): 1}


def test_zipped_counts_are_read_in_one_scan(spark, awkward_dir):
    plan = get_physical_plan(releases.scan_zipped_csv(spark, awkward_dir))
    assert plan.count("FileScan") == plan.count("MapInArrow") == 1


def test_archives_are_filtered_before_shuffle(spark, awkward_dir, as_if_large):
    dataset = Dataset(spark, awkward_dir)
    latest = releases.LatestReleases(
        dataset.read("index_pages"), dataset.read("release_zips")
    )
    plan_above_scan = get_physical_plan(latest.archives).partition("FileScan")[0]
    assert "_bits" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]


LINK_CASES = {
    "<a href>x</a><a href=>y</a><a/href='/z'/>z</a>": [
        ("", "x"),
        ("", "y"),
        ("/z", "z"),
    ],
    "<a href=/1>one <a href=/2>two</a> out <a href=/3> end": [
        ("/1", "onetwo"),
        ("/2", "two"),
        ("/3", "end"),
    ],
    """<a title=' href="/no"' hreflang=pt href="/it's">x</a>""": [("/it's", "x")],
    '<a href=" ?a&amp;b&region=1&#x41;&copy=2 ">&lt;b&gt; &apos;&amp&#150;</a>': [
        (" ?a&b&region=1A&copy=2 ", "<b> '&–")
    ],
    "<a href=x> &#32;a <abbr>b</abbr>&am<i>p; </a>": [("x", "ab&amp;")],
    "<!--><a href=x>y</a><!-- <a href=z>never closed": [("x", "y")],
    "<script><!-- </script><a href=x>y</a><style><a href=z>": [("x", "y")],
    "<scripted>1 < 2 <<a href=x>y</a><a href='cut off": [("x", "y")],
    "<p>-" * 200_000 + "<a href=x>" + "<i>y" * 50_000: [("x", "y" * 50_000)],
}


def test_extract_links_handles_malformed_and_large_pages(spark):
    pages_df = spark.createDataFrame(
        pa.table({"page": range(len(LINK_CASES)), "html": [*LINK_CASES]})
    )
    assert sorted(count_rows(extract_links(pages_df))) == [
        (page, pos, *link)
        for page, links in enumerate(LINK_CASES.values())
        for pos, link in enumerate(links)
    ]


def test_jdbc_write_overwrites_table_and_read_deduplicates_task_retries(
    spark, tmp_path
):
    database = jdbc.Database(f"jdbc:derby:{tmp_path}/db;create=true", connections=3)
    text_expr = "elt(int(id % 3) + 1, '', NULL, 'é ') AS s"
    df = spark.range(0, 40, 1, 4).selectExpr("id % 5 AS n", text_expr)
    jdbc.write_jdbc(df.limit(3), database, "kept", numbered=True)
    jdbc.write_jdbc(df, database, "kept", numbered=True)
    assert tuple(
        jdbc.read_jdbc(spark, database, "SELECT COUNT(*) AS n FROM kept").first()
    ) == (40,)

    first_task_df = jdbc.read_jdbc(
        spark, database, "SELECT * FROM kept WHERE ROW_ID < 10"
    )
    spark.createDataFrame(first_task_df.toArrow()).write.jdbc(
        database.url, "kept", mode="append"
    )
    assert count_rows(jdbc.read_jdbc_table(spark, database, "kept")) == count_rows(df)
    assert count_rows(
        jdbc.read_jdbc_table(spark, database, "kept", written_rows=40)
    ) == count_rows(df)


def test_jdbc_export_adds_no_columns_and_numbered_read_has_balanced_partitions(
    spark, tmp_path
):
    database = jdbc.Database(f"jdbc:derby:{tmp_path}/db;create=true", connections=8)
    df = spark.range(0, 4000, 1, 3).selectExpr("1 AS n")
    jdbc.write_jdbc(df.limit(2), database, "exported")
    assert jdbc.read_jdbc(spark, database, "SELECT * FROM exported").columns == ["n"]

    jdbc.write_jdbc(df, database, "numbered", numbered=True)
    result_df = jdbc.read_jdbc_table(spark, database, "numbered", written_rows=4000)
    partition_sizes = count_rows(result_df.selectExpr("spark_partition_id()")).values()
    assert (
        len(partition_sizes) == 8
        and sum(partition_sizes) == 4000
        and max(partition_sizes) < 600
    )
