"""Route release archive members to tables and extract their contents.

A member matches a table if its path contains the table's pattern and ends in ``.csv``, ignoring
case. The first match in archive order is the table's *routed* member. An archive is ``ok`` if every
table has one, ``incomplete`` if not, and ``unreadable`` if it is not a valid ZIP file.

Spark cannot read ZIP files, so tasks open them in Python. They decompress only the requested
members and leave CSV parsing to the JVM. Archives are supplied as a DataFrame of files (see
:mod:`rollcall.sources.blobs`) whose other columns are passed through.
"""

from __future__ import annotations

import hashlib
import lzma
import re
import shutil
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import DataFrame

from rollcall.sources.blobs import FileRow, resolve_file_system, map_files, open_file
from rollcall.sources.csv_pieces import split_stream
from rollcall.sources.delimited import CENSUS_CSV, CsvFormat
from rollcall.sources.storage import Folder
from rollcall.spec import TableSpec

OK = "ok"
INCOMPLETE = "incomplete"
UNREADABLE = "unreadable"

# Raised by corrupt, encrypted or unsupported archives. Storage errors are left to task retries.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class _Archive:
    """An open ZIP archive. ``matches`` maps each table to the positions of its matching members."""

    def __init__(self, row: FileRow, stream, patterns: dict[str, re.Pattern]):
        self.row = row
        try:
            self._zip = zipfile.ZipFile(stream)
        except _CORRUPT_ARCHIVE_ERRORS:
            self._zip = None
        self.members = self._zip.infolist() if self._zip else []
        self.matches = {
            table: [
                pos
                for pos, entry in enumerate(self.members)
                if pattern.search(entry.filename)
            ]
            for table, pattern in patterns.items()
        }
        self.routed = {
            table: positions[0]
            for table, positions in self.matches.items()
            if positions
        }
        is_complete = len(self.routed) == len(patterns)
        self.status = (
            UNREADABLE if self._zip is None else OK if is_complete else INCOMPLETE
        )

    @contextmanager
    def open(self, pos: int) -> Iterator[BinaryIO]:
        try:
            with self._zip.open(self.members[pos]) as member:
                yield member
        except OSError as error:
            # bzip2 has no dedicated exception type; storage errors never use this message.
            if error.args == ("Invalid data stream",):
                raise zipfile.BadZipFile(*error.args) from error
            raise

    def pieces(self, pos: int, csv_format: CsvFormat) -> Iterator[bytes | None]:
        """Yield a member as standalone CSV chunks. If corrupt, a final None marks it unreadable."""
        try:
            with self.open(pos) as member:
                yield from split_stream(member, csv_format)
        except _CORRUPT_ARCHIVE_ERRORS:
            yield None


def _map_archives(
    archives_df: DataFrame,
    specs: Sequence[TableSpec],
    process_archive: Callable[[_Archive], Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    flags = re.IGNORECASE | re.ASCII | re.DOTALL
    patterns = {
        s.name: re.compile(rf"(?:{s.member_pattern}).*\.csv\Z", flags) for s in specs
    }

    def process_file(row: FileRow) -> Iterator[tuple]:
        with open_file(row) as stream:
            yield from process_archive(_Archive(row, stream, patterns))

    return map_files(archives_df, process_file, output_ddl)


def route_members(archives_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return the archive ``status``, routed ``member`` and its ``n_bytes`` per archive and table.

    ``member`` is null if nothing matches the table. Only the ZIP central directory is read.
    """

    def list_routes(archive: _Archive) -> Iterator[tuple]:
        for table, positions in archive.matches.items():
            entry = archive.members[positions[0]] if positions else None
            yield archive.status, table, entry and entry.filename, entry and entry.file_size

    output_ddl = "status string, table_name string, member string, n_bytes bigint"
    return _map_archives(archives_df, specs, list_routes, output_ddl)


def unpack_routed(
    archives_df: DataFrame,
    specs: Sequence[TableSpec],
    csv_format: CsvFormat = CENSUS_CSV,
    only_complete: bool = True,
) -> DataFrame:
    """Unpack routed members into CSV chunks with ``status``, ``table_name`` and ``content``.

    With ``only_complete``, an archive missing any table in ``specs`` produces a single status-only
    row.
    """

    def unpack_members(archive: _Archive) -> Iterator[tuple]:
        if only_complete and archive.status != OK:
            yield archive.status, None, None
            return
        for table, pos in archive.routed.items():
            yield from (
                (archive.status, table, chunk)
                for chunk in archive.pieces(pos, csv_format)
            )

    return _map_archives(
        archives_df,
        specs,
        unpack_members,
        "status string, table_name string, content binary",
    )


def unpack_skipped(
    archives_df: DataFrame,
    specs: Sequence[TableSpec],
    csv_format: CsvFormat = CENSUS_CSV,
) -> DataFrame:
    """Unpack members that match a table but follow its routed member, as CSV chunks."""

    def unpack_members(archive: _Archive) -> Iterator[tuple]:
        for table, routed_pos in archive.routed.items():
            for pos in archive.matches[table][1:]:
                filenames = (
                    archive.members[pos].filename,
                    archive.members[routed_pos].filename,
                )
                yield from (
                    (table, pos, *filenames, chunk)
                    for chunk in archive.pieces(pos, csv_format)
                )

    output_ddl = "table_name string, pos int, member string, routed_member string, content binary"
    return _map_archives(archives_df, specs, unpack_members, output_ddl)


def fingerprint(archives_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Compute a SHA-256 ``digest`` per ``ok`` archive, using only its routed members' contents."""

    def compute_digest(archive: _Archive) -> Iterator[tuple]:
        if archive.status != OK:
            return
        digest = hashlib.sha256()
        try:
            for pos in archive.routed.values():
                with archive.open(pos) as member:
                    digest.update(hashlib.file_digest(member, "sha256").digest())
        except _CORRUPT_ARCHIVE_ERRORS:
            return
        yield (digest.digest(),)

    return _map_archives(archives_df, specs, compute_digest, "digest binary")


def extract_routed(
    archives_df: DataFrame,
    specs: Sequence[TableSpec],
    output_dir: str,
    id_column: str = "archive_id",
) -> DataFrame:
    """Extract routed members of ``ok`` archives to ``<output_dir>/<table>/<id>.csv``, unmodified.

    Returns ``status``, ``table_name``, ``path`` and ``n_bytes`` per file, and a status-only row for
    every other archive. Members are written to temporary files and renamed only after all of them
    pass their checksums, so corruption and task retries never leave partial output. Member paths
    are never used as file system paths.
    """
    root_uri = Folder(archives_df.sparkSession, output_dir).uri

    def extract(archive: _Archive) -> Iterator[tuple]:
        if archive.status != OK:
            yield archive.status, None, None, None
            return
        fs, base_path = resolve_file_system(root_uri)
        temp_paths = {}
        try:
            for table, pos in archive.routed.items():
                fs.create_dir(f"{base_path}/{table}")
                temp_paths[table] = f"{base_path}/{table}/.{uuid.uuid4().hex}.draft"
                with fs.open_output_stream(
                    temp_paths[table]
                ) as temp_file, archive.open(pos) as member:
                    shutil.copyfileobj(member, temp_file)
        except _CORRUPT_ARCHIVE_ERRORS:
            for temp_path in temp_paths.values():
                fs.delete_file(temp_path)
            yield UNREADABLE, None, None, None
            return
        for table, pos in archive.routed.items():
            relative_path = f"{table}/{int(archive.row[id_column])}.csv"
            fs.move(temp_paths[table], f"{base_path}/{relative_path}")
            yield OK, table, f"{root_uri}/{relative_path}", archive.members[
                pos
            ].file_size

    output_ddl = "status string, table_name string, path string, n_bytes bigint"
    return _map_archives(archives_df, specs, extract, output_ddl)
