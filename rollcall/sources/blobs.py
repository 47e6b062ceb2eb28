"""File access from within Spark tasks.

In a DataFrame of files, each row has either binary ``content`` or a ``path``. Paths are used for
files too large for a single column value; these are streamed, never fully loaded into memory.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from typing import Any, BinaryIO

import pyarrow as pa
import pyarrow.fs as arrow_files
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FileRow = dict[str, Any]

_FILE_SOURCE_COLUMNS = ("content", "path")
_OUTPUT_BATCH_BYTES = 32 << 20


def list_files(spark: SparkSession, *patterns: str) -> DataFrame:
    """List matching files' ``path``, ``n_bytes`` and ``modified_at`` (UTC) without reading them."""
    modified_at_expr = "convert_timezone('UTC', CAST(modificationTime AS timestamp_ntz)) AS modified_at"
    listing_df = spark.read.format("binaryFile").load(list(patterns))
    nonempty_df = listing_df.selectExpr("path", "length AS n_bytes", modified_at_expr)
    # The binaryFile source omits zero-byte files, but they must cause their load to be rejected.
    # Convert Spark's existing file listing to rows in the JVM, without collecting it into Python.
    jvm = spark._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        listing_df._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    path_expr = "regexp_replace(url_decode(replace(value, '+', '%2B')), '^([^/]*):///', '$1:/') AS path"
    all_paths_df = DataFrame(uris.toDF(), spark).selectExpr(path_expr)
    return nonempty_df.union(
        all_paths_df.join(nonempty_df, "path", "left_anti").selectExpr(
            "path", "0L", "NULL"
        )
    )


def select_with_file_source(files_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus ``content`` and ``path``, where present."""
    return files_df.select(
        *columns, *(name for name in _FILE_SOURCE_COLUMNS if name in files_df.columns)
    )


def resolve_file_system(uri: str) -> tuple[arrow_files.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return arrow_files.LocalFileSystem(), "/" + rest.lstrip("/")
    return arrow_files.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def open_file(row: FileRow) -> BinaryIO:
    """Open a row's file as a seekable stream. Null content is treated as an empty file."""
    if row.get("path") is None:
        return io.BytesIO(row.get("content") or b"")
    fs, path = resolve_file_system(row["path"])
    return fs.open_input_file(path)


def map_files(
    files_df: DataFrame,
    process_file: Callable[[FileRow], Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Flat-map each file to the rows that ``process_file`` yields for it.

    ``output_ddl`` is the schema of those rows. Its columns replace ``content`` or ``path``; all
    other input columns are passed through to each output row.
    """
    passthrough_fields = [
        field for field in files_df.schema if field.name not in _FILE_SOURCE_COLUMNS
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    output_schema = StructType.fromDDL(output_ddl)
    output_fields = list(to_arrow_schema(output_schema))

    def build_batch(
        batch: pa.RecordBatch, source_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        arrays = [batch[name].take(source_indices) for name in passthrough_names]
        arrays += [
            pa.array(values, f.type) for values, f in zip(zip(*rows), output_fields)
        ]
        return pa.record_batch(
            arrays, names=passthrough_names + [f.name for f in output_fields]
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, buffered_bytes = [], [], 0
            for source_index, file_row in enumerate(batch.to_pylist()):
                for row in process_file(file_row):
                    source_indices.append(source_index)
                    rows.append(row)
                    buffered_bytes += sum(
                        len(value) for value in row if isinstance(value, bytes)
                    )
                    if buffered_bytes >= _OUTPUT_BATCH_BYTES:
                        yield build_batch(batch, source_indices, rows)
                        source_indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield build_batch(batch, source_indices, rows)

    return files_df.mapInArrow(
        process_batches, StructType([*passthrough_fields, *output_schema])
    )
