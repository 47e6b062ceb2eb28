"""Helpers for building small test datasets and comparing results."""

import io
import math
import uuid
import zipfile
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rollcall.sources.dataset import SCHEMAS

NOON = datetime(2026, 3, 2, 12)

# Force large-table code paths on small inputs: no broadcast joins, salted keys and multiple tasks.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.rollcall.hotKeyRows": "4",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def add_parquet_file(folder, table_name, rows):
    """Add a Parquet file to a table. Omitted columns are null, or ``NOON`` for timestamps."""
    columns = dict(column.split() for column in SCHEMAS[table_name].split(", "))
    defaults = {
        column: NOON for column, dtype in columns.items() if dtype == "timestamp_ntz"
    }
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist([{**defaults, **row} for row in rows], schema), part_path
    )


def write_dataset(folder, files=1, **tables):
    """Write all nine tables, each split across ``files`` files. Omitted tables are empty."""
    for name in SCHEMAS:
        for part in range(files):
            add_parquet_file(folder, name, tables.get(name, [])[part::files])
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def school(year, school_id, **columns):
    key = {"nu_ano_censo": year, "co_entidade": school_id}
    return {**key, "tp_situacao_funcionamento": 1, **columns}


def classes(year, school_id, count, **columns):
    return {
        "nu_ano_censo": year,
        "co_entidade": school_id,
        "qt_tur_bas": count,
        **columns,
    }


def pupils(year, school_id, count, **columns):
    return {
        "nu_ano_censo": year,
        "co_entidade": school_id,
        "qt_mat_bas": count,
        **columns,
    }


def raw(load_id, row, loaded_at=NOON):
    """Convert a typed row to a raw row with string values and load metadata."""
    string_values = {
        name: None if value is None else str(value) for name, value in row.items()
    }
    return {**string_values, "load_id": load_id, "_loaded_at": loaded_at}


def build_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def run_sql(folder, query):
    """Run a DuckDB query against a dataset and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(query))


def count_rows(df, *columns):
    """Collect a DataFrame as a Counter of row tuples, ignoring order but counting duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual, expected, tolerance=0.0):
    """Assert that two lists of dicts are equal as multisets. Floats may differ by ``tolerance``."""

    def sort_rows(rows):
        def exact_values_first(row):
            values = sorted(row.values(), key=lambda value: isinstance(value, float))
            return [repr(value) for value in values]

        return sorted(rows, key=exact_values_first)

    def is_close(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert list(row) == list(expected_row), f"{list(row)} != {list(expected_row)}"
        assert all(
            map(is_close, row.values(), expected_row.values())
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df, folder, query, tolerance=0.0):
    actual = df.toArrow()
    expected = run_sql(folder, query)
    schema, expected_schema = (
        [(f.name, str(f.type)) for f in table.schema] for table in (actual, expected)
    )
    assert schema == expected_schema, f"{schema} != {expected_schema}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist(), tolerance)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_changed_partitions(before, after, *tables):
    """Return the partitions of ``tables`` whose files differ between two snapshots."""
    changes = (
        before.partitions(t).items() ^ after.partitions(t).items() for t in tables
    )
    return {partition for change in changes for partition, _ in change}


def measure_shuffle_bytes(spark, action):
    """Return the shuffle bytes written by the Spark jobs that ``action`` runs."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - before


def count_scanned_rows(spark, action):
    """Return the number of input records read by the Spark jobs that ``action`` runs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(store.lastStageAttempt(stage).inputRecords() for stage in stages)
