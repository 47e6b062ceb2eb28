"""Table specs: the single source of truth for each table's columns, types, constraints and key."""

from __future__ import annotations

from dataclasses import dataclass

LOAD_ID = "load_id"
LOADED_AT = "_loaded_at"
# Lineage columns in stored history: the load's source, and its fetch time when used for ordering.
SOURCE = "_source"
FETCHED_AT = "_fetched_at"


@dataclass(frozen=True)
class Field:
    """A data column. ``type`` is ``string``, ``smallint``, ``int`` or ``bigint``."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None

    @property
    def is_text(self) -> bool:
        return self.type == "string"


@dataclass(frozen=True)
class TableSpec:
    """A table that is ingested as strings and stored as typed history.

    A load replaces existing rows by ``key``, which need not be unique. The key consists of the year
    and school columns, and history is partitioned by both. ``member_pattern`` matches the table's
    file in a release archive.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    member_pattern: str

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{field.name} string" for field in self.fields)

    @property
    def typed_schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def raw_table(self) -> str:
        return f"raw.{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver.{self.name}"

    @property
    def quarantine_table(self) -> str:
        return f"quarantine.{self.name}"

    @property
    def replaced_table(self) -> str:
        return f"replaced.{self.name}"
