"""Validate raw loads and upsert them into the typed silver tables.

A *load* is the set of rows that share a ``load_id`` across all tables. It is accepted if it has no
invalid rows and no unreadable files; otherwise none of it is applied. Any number of loads can be
validated in one pass and applied in a second.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from rollcall.census import KEY, SCHOOL, TABLES, VALID_YEARS, YEAR
from rollcall.functions.literals import is_one_of, literal, to_named_columns
from rollcall.functions.values import is_invalid_row, parse_integer
from rollcall.operators.bloom import BloomFilter
from rollcall.operators.conform import cast_typed, stamp_loaded_at, utc_now
from rollcall.operators.frames import (
    union_per_table,
    union_per_table_in_parallel,
    union_all,
)
from rollcall.operators.joins import Lookup, total_bytes
from rollcall.operators.ordering import with_lag_and_lead
from rollcall.plans.layers import LOAD_LOG, align_to_table_schema, stored_schema
from rollcall.plans.quality import check_tables
from rollcall.plans.schools import HAS_KEY
from rollcall.session import (
    checkpoint,
    checkpoint_with_metrics,
    scratch_table,
    run_concurrently,
)
from rollcall.sources.warehouse import Partition, Snapshot, Warehouse
from rollcall.spec import FETCHED_AT, LOAD_ID, LOADED_AT, SOURCE, TableSpec

log = logging.getLogger(__name__)

RawTables = Mapping[TableSpec, DataFrame]

_LOAD_TABLE_KEY = [LOAD_ID, "table_name"]
_COUNT_COLUMNS = ("raw_rows", "faulty_rows", "unreadable_files", "doubtful_rows")
_LOAD_AGGREGATES = {
    **{n: f"nvl(sum({n}), 0)" for n in _COUNT_COLUMNS},
    "checksum": "try_sum(checksum)",
}


def validate_loads(
    snapshot: Snapshot, raw: RawTables, files: DataFrame | None = None
) -> DataFrame:
    """Return counts, a checksum, affected ``partitions`` and ``accepted`` per load and table.

    ``doubtful_rows`` counts rows that would fail a quality check. ``opens_load`` is true for
    exactly one row per load.
    """

    def row_metrics(spec: TableSpec) -> DataFrame:
        parsed = raw[spec].select(
            LOAD_ID,
            *to_named_columns(
                **{
                    column: parse_integer(column, spec.field(column).type)
                    for column in KEY
                }
            ),
            *to_named_columns(
                raw_rows="1",
                faulty_rows=f"int({is_invalid_row(spec)})",
                unreadable_files="0",
            ),
            *to_named_columns(
                checksum="hash({})".format(
                    ", ".join(f"nvl({c}, '')" for c in spec.columns)
                )
            ),
        )
        year_out_of_range = "{} NOT BETWEEN {} AND {}".format(YEAR, *VALID_YEARS)
        fails_quality = f"int({SCHOOL} IS NULL OR {year_out_of_range})"
        derived_columns = to_named_columns(
            part=snapshot.partition_of(*KEY), doubtful_rows=fails_quality
        )
        return parsed.select("*", *derived_columns)

    metrics = union_per_table(raw, row_metrics)
    if files is not None:
        unreadable = to_named_columns(unreadable_files="int(NOT readable)")
        metrics = union_all([metrics, files.select(*_LOAD_TABLE_KEY, *unreadable)])
    load_flags = to_named_columns(
        accepted=f"sum(faulty_rows + unreadable_files) OVER (PARTITION BY {LOAD_ID}) = 0",
        opens_load=f"table_name = min(table_name) OVER (PARTITION BY {LOAD_ID})",
    )
    aggregates = to_named_columns(
        **_LOAD_AGGREGATES, partitions="sort_array(collect_set(part))"
    )
    return metrics.groupBy(*_LOAD_TABLE_KEY).agg(*aggregates).select("*", *load_flags)


def rejected_loads(raw: RawTables) -> Lookup:
    """Return a lookup of the load ids that have an invalid row in any table."""
    invalid_ids = union_all(
        df.filter(is_invalid_row(spec)).select(LOAD_ID) for spec, df in raw.items()
    )
    return Lookup(invalid_ids.distinct(), [LOAD_ID])


def get_accepted_rows(
    raw: RawTables, specs: Sequence[TableSpec] = TABLES
) -> dict[TableSpec, DataFrame]:
    """Return the typed rows of accepted loads for ``specs``. Validation covers all of ``raw``."""
    rejected = rejected_loads(raw)
    return {
        spec: cast_typed(rejected.join(raw[spec], "left_anti"), spec, "none")
        for spec in specs
    }


def build_key_versions(
    history: DataFrame, incoming: DataFrame, **measures: str
) -> DataFrame:
    """Aggregate each incoming key once per load, and once for its history with a null load id."""
    new = (
        incoming.filter(HAS_KEY)
        .groupBy(*KEY, LOAD_ID)
        .agg(*to_named_columns(**measures))
    )
    old = history.groupBy(*KEY).agg(*to_named_columns(**measures))
    return union_all(
        [new, old.join(incoming.select(*KEY).distinct(), list(KEY), "left_semi")]
    )


class _MergePlan(NamedTuple):
    """The rows of a table's changed partitions, and the ``versions`` of the affected keys.

    ``untouched`` holds the existing rows that no pending row can replace. ``rows`` holds the rest,
    with their version order in ``turn``. The merge removes those that match ``replaced``.
    """

    untouched: DataFrame
    rows: DataFrame
    versions: DataFrame
    replaced: Lookup


class Promotion:
    """A single run that applies the accepted loads in ``raw`` to a warehouse's silver tables.

    The constructor validates the loads. :meth:`stage` writes one table without committing it, and
    :meth:`run` stages the rest and commits them together with the load log entries. After an
    interruption, a new promotion of the same rows reuses the staged tables and their log counts.

    Loads from one ``source`` are ordered by ``_fetched_at``, if present in the raw rows, then by
    id. The order holds across runs: a late-arriving load does not overwrite one that sorts after
    it. Rows from any other source are treated as older. A previously applied load is skipped unless
    its rows have changed, in which case it is reapplied without inserting any row twice.

    ``files``, if given, has a ``readable`` flag for each source file.
    ``meanwhile`` runs concurrently with validation and may write the history to merge into.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        raw: RawTables,
        source: str,
        specs: Sequence[TableSpec] = TABLES,
        files: DataFrame | None = None,
        meanwhile: Callable[[], None] = lambda: None,
    ):
        self.spark = warehouse.spark
        self.raw = raw
        self.source = source
        self.specs = specs
        validate = partial(self._judge, warehouse.snapshot(), files)
        (self.tally, self._found), _ = run_concurrently(self.spark, validate, meanwhile)
        self.before = warehouse.snapshot()
        self.change = self.before.begin(resume_as=f"loads{self._found['fingerprint']}")
        self.loaded_at = datetime.fromisoformat(
            self.change.remember("started", str(utc_now()))
        )
        self._contests: dict[TableSpec, _MergePlan] = {}
        self.accepted_loads: int = self._found["accepted_loads"]
        self.rejected_loads: int = self._found["rejected_loads"]
        if self.rejected_loads:
            message = "Rejected %d loads from %s, the first being %s; %s lists them all"
            first_rejected = self._found["first_rejected"]
            log.warning(message, self.rejected_loads, source, first_rejected, LOAD_LOG)
        if revised := ", ".join(sorted(self._found["revised_tables"])):
            message = "Applying loads again whose %s rows have changed; %s marks them as revised"
            log.warning(message, revised, LOAD_LOG)

    def _judge(
        self, snapshot: Snapshot, files: DataFrame | None
    ) -> tuple[DataFrame, dict]:
        """Validate the loads in a single pass and return the load summary and run metrics."""
        summary = self._mark_pending(
            snapshot, validate_loads(snapshot, self.raw, files)
        )
        by_partition = summary.selectExpr(
            "*", "posexplode_outer(partitions) AS (place, part)"
        )
        by_partition = by_partition.withColumn("once", expr("nvl(place, 0) = 0")).drop(
            "partitions"
        )
        input_rows_sql = "sum(IF(once AND table_name = '{}' AND (pending OR NOT accepted), raw_rows, 0))"
        skipped_loads_sql = "count_if(once AND table_name = '{}' AND NOT pending)"
        by_partition, metrics = checkpoint_with_metrics(
            by_partition,
            touched="collect_set(IF(pending AND place >= 0, struct(table_name, part), NULL))",
            pending="count_if(once AND pending)",
            revised_tables="collect_set(IF(pending AND revised, table_name, NULL))",
            accepted_loads="count_if(once AND opens_load AND accepted)",
            rejected_loads="count_if(once AND opens_load AND NOT accepted)",
            first_rejected=f"min(IF(accepted, NULL, {LOAD_ID}))",
            fingerprint=f"bit_xor(xxhash64({literal(self.source)}, {snapshot.buckets}, *))",
            **{
                f"offered_{spec.name}": input_rows_sql.format(spec.name)
                for spec in self.specs
            },
            **{
                f"skipped_{spec.name}": skipped_loads_sql.format(spec.name)
                for spec in self.specs
            },
        )
        return by_partition.filter("once").drop("place", "part", "once"), metrics

    def _mark_pending(self, snapshot: Snapshot, summary: DataFrame) -> DataFrame:
        """Flag loads as ``pending`` (to apply in this run) and ``revised`` (changed since applied)."""
        is_eligible = col("accepted") & col("table_name").isin(
            [spec.name for spec in self.specs]
        )
        if LOAD_LOG not in snapshot:
            return summary.withColumns({"pending": is_eligible, "revised": lit(False)})
        signature = "struct(raw_rows, checksum)"
        entries = snapshot.read(LOAD_LOG).filter(
            f"applied AND source = {literal(self.source)}"
        )
        last_applied = entries.groupBy(*_LOAD_TABLE_KEY).agg(
            *to_named_columns(known=f"max_by({signature}, {LOADED_AT})")
        )
        has_changed = expr(f"NOT known <=> {signature}")
        flags = {
            "pending": is_eligible & has_changed,
            "revised": isnotnull("known") & has_changed,
        }
        return (
            summary.join(last_applied, _LOAD_TABLE_KEY, "left")
            .withColumns(flags)
            .drop("known")
        )

    def partitions(self, spec: TableSpec) -> set[Partition]:
        """Return the partitions of a silver table that this run changes."""
        return {
            tuple(part) for table, part in self._found["touched"] if table == spec.name
        }

    def stage(self, spec: TableSpec) -> None:
        """Write one silver table's changed partitions. Readers see them only after the commit."""
        txn = self.change
        table = spec.silver_table
        partitions = self.partitions(spec)
        if table in txn.written:
            log.info("%s is already staged", table)
        elif partitions:
            merge_plan = self._contest(spec)
            self._remember_deletions(spec)
            latest = merge_plan.versions.filter("NOT replaced")
            replaced, retained = merge_plan.replaced.split(
                merge_plan.rows, other_keys=latest
            )
            if spec.replaced_table in txn and spec.replaced_table not in txn.written:
                txn.append(spec.replaced_table, align_to_table_schema(replaced, table))
            txn.overwrite(
                table,
                align_to_table_schema(retained, table),
                spec.key,
                partitions,
                merge_plan.untouched,
            )
        elif table not in txn:
            txn.clear(table, stored_schema(table), spec.key)

    def run(self) -> Promotion:
        """Stage the remaining tables and the load log, then commit them atomically."""
        entries = self.outcomes().filter("applied OR NOT accepted")
        entries = entries.selectExpr(f"{literal(self.source)} AS source", "*")
        writes = [partial(self.stage, spec) for spec in self.specs]
        if LOAD_LOG not in self.change.written:
            entries = stamp_loaded_at(entries, self.loaded_at)
            writes.append(partial(self.change.append, LOAD_LOG, entries))
        run_concurrently(self.spark, *writes)
        self.change.commit()
        return self

    def _contest(self, spec: TableSpec) -> _MergePlan:
        """Build and cache a table's merge plan without shuffling the unaffected history.

        Each key version records whether it is ``replaced`` and how many rows it ``deleted`` (the
        previous version's row count), so one pass over the keys yields both the plan and its counts.
        """
        if spec not in self._contests:
            existing, incoming = self._rows_in_turn(spec)
            candidates, untouched = self._split_stored(spec, existing, incoming)
            merge_rows = candidates.union(incoming)
            versions = merge_rows.filter(HAS_KEY).groupBy(*KEY, "turn").count()
            max_versions = self._found["pending"] + 1
            with_neighbors = with_lag_and_lead(
                versions, KEY, ["turn"], ["count"], max_versions
            )
            outcome_columns = to_named_columns(
                deleted="previous.count", replaced="next IS NOT NULL"
            )
            resolved = with_neighbors.select(*KEY, "turn", *outcome_columns)
            conflict_bytes = total_bytes(
                resolved.schema, where="deleted > 0 OR replaced"
            )
            resolved, metrics = checkpoint_with_metrics(resolved, bytes=conflict_bytes)
            replaced = Lookup(
                resolved.filter("replaced"), [*KEY, "turn"], n_bytes=metrics["bytes"]
            )
            untouched = align_to_table_schema(untouched, spec.silver_table)
            self._contests[spec] = _MergePlan(untouched, merge_rows, resolved, replaced)
        return self._contests[spec]

    def _split_stored(
        self, spec: TableSpec, existing: DataFrame, incoming: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split existing rows into those that may match an incoming key and those that cannot.

        The possible matches are checkpointed so that each merge step does not rescan the history.
        """
        shared_partitions = (
            self.partitions(spec) & self.before.partitions(spec.silver_table).keys()
        )
        if not shared_partitions:
            return existing.limit(0), existing
        incoming_keys = incoming.filter(HAS_KEY).filter(
            is_one_of([YEAR], {(year,) for year, _ in shared_partitions})
        )
        incoming_keys, metrics = checkpoint_with_metrics(
            incoming_keys.select(*KEY), keys="count(*)"
        )
        if not metrics["keys"]:
            return existing.limit(0), existing
        key = f"struct({', '.join(KEY)})"
        candidates, untouched = BloomFilter.sized_for(
            incoming_keys, key, metrics["keys"]
        ).split(existing, key)
        return checkpoint(candidates), untouched

    def _pending_rows(self, spec: TableSpec) -> DataFrame:
        """Return the rows that this run applies to a table, in the silver schema.

        If the skipped load ids are too many to broadcast, excluding them shuffles little more than
        their own rows. The result is then materialized, since the merge reads it several times.
        """

        def to_silver_schema(raw_df: DataFrame) -> DataFrame:
            typed_df = cast_typed(raw_df, spec, "none").withColumn(
                SOURCE, lit(self.source)
            )
            return align_to_table_schema(
                stamp_loaded_at(typed_df, self.loaded_at), spec.silver_table
            )

        n_skipped = self._found[f"skipped_{spec.name}"]
        if not n_skipped:
            return to_silver_schema(self.raw[spec])
        skipped_ids = self.tally.filter(
            f"table_name = {literal(spec.name)} AND NOT pending"
        ).select(LOAD_ID)
        skipped = Lookup(skipped_ids, [LOAD_ID], n_bytes=8 * n_skipped)
        _, pending = skipped.split(self.raw[spec])
        return (
            to_silver_schema(pending)
            if skipped.is_small
            else scratch_table(to_silver_schema(pending))
        )

    def _rows_in_turn(self, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
        """Return the changed partitions' existing and pending rows, with the ``turn`` sort key."""
        table = spec.silver_table
        incoming = self._pending_rows(spec)
        existing = self.before.read(
            table, self.partitions(spec), if_absent=stored_schema(table)
        )
        if spec.name in self._found["revised_tables"]:
            # Null-key rows never replace anything, so drop those already stored to avoid duplicates.
            has_null_key = f"NOT ({HAS_KEY})"
            already_loaded = stamp_loaded_at(
                existing.filter(has_null_key), self.loaded_at
            )
            incoming = incoming.filter(HAS_KEY).union(
                incoming.filter(has_null_key).exceptAll(already_loaded)
            )

        def with_sort_key(df: DataFrame, is_new: bool) -> DataFrame:
            same_source = f"{SOURCE} = {literal(self.source)}"
            sort_fields = ", ".join(
                f"IF({same_source}, {c}, NULL) AS {c}" for c in (FETCHED_AT, LOAD_ID)
            )
            return df.selectExpr(
                "*", f"struct({sort_fields}, {is_new} AS is_new) AS turn"
            )

        return with_sort_key(existing, is_new=False), with_sort_key(
            incoming, is_new=True
        )

    def _remember_deletions(self, spec: TableSpec) -> DataFrame:
        """Persist and return a table's deleted row counts per load, so a restart can skip the merge."""

        def count_deletions() -> DataFrame:
            versions = self._contest(spec).versions.filter(
                "turn.is_new AND deleted > 0"
            )
            return versions.groupBy(f"turn.{LOAD_ID}").agg(
                *to_named_columns(deleted="sum(deleted)")
            )

        schema = f"{LOAD_ID} bigint, deleted bigint"
        return self.change.remember_rows(
            f"deleted_{spec.name}", schema, count_deletions
        )

    def outcomes(self) -> DataFrame:
        """Return the validation status, this run's ``applied`` flag and counts per load and table.

        ``deleted`` and ``inserted`` are counted as if the loads were applied sequentially: a load
        deletes the previous version of each of its keys, which an earlier load may have inserted.
        """
        deleted = union_per_table_in_parallel(
            self.spark, self.specs, self._remember_deletions
        )
        # Sort-merge join: the counts grow with the loads, but their compressed size would trigger a broadcast.
        loads = self.tally.join(deleted.hint("merge"), _LOAD_TABLE_KEY, "left")
        change_counts = to_named_columns(
            deleted="nvl(deleted, 0)", inserted="IF(pending, raw_rows, 0)"
        )
        status_columns = ["accepted", *to_named_columns(applied="pending"), "revised"]
        return loads.select(
            *_LOAD_TABLE_KEY, *status_columns, *_LOAD_AGGREGATES, *change_counts
        )

    def load_stats(self) -> DataFrame:
        """Return the number of rows read, deleted and inserted per load and table."""
        return self.outcomes().select(
            *_LOAD_TABLE_KEY, "accepted", "raw_rows", "deleted", "inserted"
        )

    def log_counts(self) -> None:
        """Log per-table totals of this run's load log entries."""
        is_current_run = f"{LOADED_AT} = TIMESTAMP_NTZ '{self.loaded_at}'"
        entries = self.change.read(LOAD_LOG).filter(is_current_run)
        totals = entries.groupBy("table_name").sum("raw_rows", "deleted", "inserted")
        for row in sorted(totals.take(len(self.raw))):
            log.info("%s: %d new rows read, %d deleted, %d inserted", *row)

    def check_quality(self) -> DataFrame:
        """Run the quality checks on the silver rows this run added, against its input row counts.

        Existing history and previously applied loads are excluded. Otherwise the row count check
        could never pass after the first run.
        """

        def read_added_rows(spec: TableSpec) -> DataFrame:
            df = self.change.read(spec.silver_table, self.partitions(spec))
            return df.filter(f"{LOADED_AT} = TIMESTAMP_NTZ '{self.loaded_at}'")

        expected_rows = {
            spec: self._found[f"offered_{spec.name}"] or 0 for spec in self.specs
        }
        return check_tables(self.spark, read_added_rows, expected_rows)
