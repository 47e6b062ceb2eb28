"""Data quality checks. All checks on a table run in a single scan that returns one row."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from rollcall.session import map_concurrently

log = logging.getLogger(__name__)

_REPORT_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "check_name": pa.string(),
        "observed": pa.int64(),
        "expected": pa.int64(),
        "passed": pa.bool_(),
        "table_passed": pa.bool_(),
        "all_passed": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Expectation:
    """A SQL count aggregate and its expected value. An expected value of None always fails."""

    name: str
    measure: str
    expected: int | None = 0

    def is_met_by(self, observed: int | None) -> bool:
        return observed is not None and observed == self.expected


def expect_row_count(expected: int | None, name: str = "row_count") -> Expectation:
    return Expectation(name, "count(*)", expected)


def expect_not_null(column: str, name: str) -> Expectation:
    return Expectation(name, f"count_if({column} IS NULL)")


def expect_between(
    column: str, min_value: int, max_value: int, name: str
) -> Expectation:
    """Expect all values to fall within the inclusive range. Nulls pass."""
    return Expectation(
        name, f"count_if({column} NOT BETWEEN {min_value} AND {max_value})"
    )


def try_measure(
    table: str, read_table: Callable[[], DataFrame], measures: Sequence[str]
) -> list:
    """Evaluate SQL aggregates over a table, returning None for each if it is unreadable.

    A missing table or column, or a corrupt file, counts as unreadable and logs a warning. Any other
    error is re-raised.
    """
    try:
        return list(read_table().selectExpr(*measures).first())
    except (PySparkException, Py4JJavaError, KeyError) as error:
        is_missing = isinstance(error, AnalysisException | KeyError)
        if not is_missing and "FAILED_READ_FILE" not in str(error):
            raise
        log.warning("Cannot read %s: %s", table, str(error).partition("\n")[0])
        return [None] * len(measures)


def quality_report(
    spark: SparkSession,
    read_table: Callable[[str], DataFrame],
    checks: Mapping[str, Sequence[Expectation]],
) -> DataFrame:
    """Run all checks and return one row per check, with table-level and overall pass status.

    Failed checks are logged rather than raised. An unreadable table fails all of its checks.
    """

    def run_table_checks(table: str) -> list[dict]:
        observed = try_measure(
            table, lambda: read_table(table), [c.measure for c in checks[table]]
        )
        outcomes = list(zip(checks[table], observed, strict=True))
        table_passed = all(check.is_met_by(value) for check, value in outcomes)
        return [
            {
                "table_name": table,
                "check_name": check.name,
                "observed": value,
                "expected": check.expected,
                "passed": check.is_met_by(value),
                "table_passed": table_passed,
            }
            for check, value in outcomes
        ]

    results = [
        result
        for table_results in map_concurrently(spark, run_table_checks, checks)
        for result in table_results
    ]
    failures = [result for result in results if not result["passed"]]
    for failure in failures:
        log.warning(
            "%(table_name)s fails %(check_name)s: %(observed)s, not %(expected)s",
            failure,
        )
    rows = [{**result, "all_passed": not failures} for result in results]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _REPORT_SCHEMA))
