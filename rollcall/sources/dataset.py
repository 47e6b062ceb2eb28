"""Read a job's input tables with explicit schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rollcall.census import ESCOLAS, MATRICULAS, TABLES, TURMAS
from rollcall.sources.warehouse import Snapshot, Warehouse
from rollcall.spec import LOAD_ID, LOADED_AT, TableSpec

SCHEMAS = {
    **{spec.name: f"{spec.typed_schema}, {LOADED_AT} timestamp_ntz" for spec in TABLES},
    **{
        f"raw_{spec.name}": f"{LOAD_ID} bigint, {spec.text_schema}, {LOADED_AT} timestamp_ntz"
        for spec in TABLES
    },
    "csv_files": (
        "file_id bigint, delivery_id bigint, table_name string, "
        "received_at timestamp_ntz, content binary"
    ),
    # ``path`` is optional. It replaces ``content`` when an archive is too large to store inline.
    "release_zips": (
        "archive_id bigint, url string, fetched_at timestamp_ntz, content binary, path string"
    ),
    "index_pages": "page_id bigint, site string, fetched_at timestamp_ntz, html string",
}


class Dataset:
    """A folder with one ``NAME.parquet`` file or directory per table in :data:`SCHEMAS`.

    The folder may also be a warehouse, in which case its raw and silver layers supply the raw and
    typed tables. Every analysis runs the same way on loaded history and standalone Parquet files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, batch_bytes: int = 256 << 30) -> DataFrame:
        """Read the table as a file stream, processing up to ``batch_bytes`` per micro-batch."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # A glob pattern lets the path refer to either a single file or a directory.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)

    def silver(self, spec: TableSpec) -> DataFrame:
        """Return the typed history: the data columns and ``_loaded_at``."""
        if spec.silver_table in self.stored:
            return self.stored.read(spec.silver_table).select(*spec.columns, LOADED_AT)
        return self.read(spec.name)

    def raw(self, spec: TableSpec) -> DataFrame:
        """Return pending loads: ``load_id``, the data columns as strings, and ``_loaded_at``.

        When reading from a warehouse, a null ``load_id`` defaults to 0.
        """
        if spec.raw_table in self.stored:
            raw_df = self.stored.read(spec.raw_table).select(
                LOAD_ID, *spec.columns, LOADED_AT
            )
            return raw_df.fillna({LOAD_ID: 0})
        return self.read(f"raw_{spec.name}")

    @cached_property
    def stored(self) -> Snapshot:
        return Warehouse(self.spark, self.folder).snapshot()

    @cached_property
    def raw_tables(self) -> dict[TableSpec, DataFrame]:
        return {spec: self.raw(spec) for spec in TABLES}

    @cached_property
    def escolas(self) -> DataFrame:
        return self.silver(ESCOLAS)

    @cached_property
    def turmas(self) -> DataFrame:
        return self.silver(TURMAS)

    @cached_property
    def matriculas(self) -> DataFrame:
        return self.silver(MATRICULAS)
