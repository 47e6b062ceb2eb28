from fractions import Fraction
from itertools import product

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from rollcall.census import ESCOLAS, TURMAS
from rollcall.functions import aggregates, display, values
from rollcall.functions.flags import all_flags, any_flag, decode_codes
from rollcall.functions.literals import literal
from rollcall.functions.ratios import rounded_quotient
from rollcall.operators.conform import (
    cast_typed,
    conform_columns,
    faulty_rows,
    stamp_loaded_at,
)
from rollcall.spec import Field, TableSpec
from tests.awkward import BAD_NUMBERS
from tests.helpers import NOON, count_rows


def evaluate(spark, expressions, **columns):
    rows = spark.createDataFrame(pa.table(columns)).selectExpr(*expressions).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def test_literal_escapes_quotes_and_backslashes(spark):
    text = "d'Oeste \\n \\' \"é\""
    assert evaluate(spark, [literal(text)], x=[0]) == [text]


def test_quotient_rounds_exact_value_half_away_from_zero(spark):
    numbers = [0, 1, 2, 3, 8, 199, 200, 201, 403, 2000, 10**12 + 1, 2 * 10**14]
    pairs = [
        (n_sign * n, d_sign * d)
        for n, d, n_sign, d_sign in product(numbers, numbers[1:], (1, -1), (1, -1))
    ]

    def compute_expected(n, d):
        hundredths = int(abs(Fraction(100 * n, d)) + Fraction(1, 2))
        return (hundredths if n * d >= 0 else -hundredths) / 100

    numerators, denominators = map(list, zip(*pairs))
    assert evaluate(
        spark, [rounded_quotient("n", "d")], n=numerators, d=denominators
    ) == list(map(compute_expected, numerators, denominators))


def test_quotient_is_null_for_null_operand_or_zero_divisor(spark):
    quotients = evaluate(
        spark, [rounded_quotient("n", "d")], n=[1, None, 1], d=[0, 1, None]
    )
    assert quotients == [None] * 3


def test_entity_aggregates_divide_row_totals_by_distinct_entity_count(spark):
    expressions = [
        aggregates.count_entities("id"),
        aggregates.percentage_where("flag = 1", "id"),
        aggregates.per_entity_mean("n", "id"),
        aggregates.ratio_of_sums("n", "flag"),
    ]
    columns = {"id": [1, 1, 1, 2], "flag": [1, 1, 1, None], "n": [5, 5, 1, None]}
    assert evaluate(spark, expressions, **columns) == [(2, 150.0, 5.5, 3.67)]


def test_flag_conditions_and_labels_are_never_null(spark):
    expressions = [
        any_flag("ab"),
        all_flags({"a": 1, "b": 0}),
        decode_codes("a", {1: "sim"}, "?"),
    ]
    assert evaluate(spark, expressions, a=[1, 1, None, 9], b=[0, None, None, 1]) == [
        (True, True, "sim"),
        (True, False, "sim"),
        (False, False, "?"),
        (True, False, "?"),
    ]


def test_format_one_decimal_matches_python_float_rounding(spark):
    numbers = [hundredths / 100 for hundredths in (*range(-300, 2100), 123456785)]
    assert evaluate(spark, [display.format_one_decimal("x")], x=numbers) == [
        f"{x:.1f}" for x in numbers
    ]


def test_formats_trimmed_decimals_and_thousands_separators(spark):
    numbers = [100.0, 66.67, 5.5, 0.0, None, -0.05, 12345678900.0]
    expected = ["100", "66.67", "5.5", "0", "0", "-0.05", "12345678900"]
    assert evaluate(spark, [display.format_trimmed_decimal("x")], x=numbers) == expected
    formatted = evaluate(
        spark, [display.format_thousands("x")], x=[999, -12345, 1234567, None]
    )
    assert formatted == ["999", "-12.345", "1.234.567", "0"]


@pytest.mark.parametrize("required", [False, True])
@pytest.mark.parametrize("kind, bits", [("smallint", 16), ("int", 32), ("bigint", 64)])
def test_row_validation_matches_field_validation(spark, kind, bits, required):
    limit = 2 ** (bits - 1)
    offsets = [sign * 10**exponent for exponent in range(20) for sign in (-1, 1)]
    numbers = [
        sign * (limit + offset) for offset in (0, -limit, *offsets) for sign in (1, -1)
    ]
    expected = {
        template.format(n): (None, n) if -limit <= n < limit else ("out_of_range", None)
        for n in numbers
        for template in ("{}", " {:+025}\t")
    }
    expected |= {
        text: ("bad_integer", None) for text in BAD_NUMBERS + ["٣"] if text != "9" * 19
    }
    for text in (*values.MISSING_TOKENS, None):
        expected[text] = "missing_key" if required else None, None

    field = Field("x", kind, required)
    spec = TableSpec("t", (Field("w", kind), field, Field("y", kind)), ("x",), "t")
    checks = [
        values.is_invalid_row(spec),
        values.fault(field),
        values.parse_integer("x", kind),
    ]
    valid_values = ["1"] * len(expected)
    actual = evaluate(spark, checks, w=valid_values, x=list(expected), y=valid_values)
    assert actual == [
        (error_code is not None, error_code, value)
        for error_code, value in expected.values()
    ]


def test_conform_columns_keeps_first_duplicate_and_fills_missing_with_null(spark):
    source_df = spark.sql("SELECT 7, 'first', 'second', 'x'").toDF(
        "OLD.id", " Name ", "name", "extra"
    )
    conformed_df = conform_columns(
        source_df, ["name", "absent", "id"], {"old.id": "id"}
    )
    assert conformed_df.first().asDict() == {"name": "first", "absent": None, "id": "7"}


@pytest.mark.parametrize(
    "year, state, fault",
    [
        ("'1.0'", "'QR'", "bad_integer"),
        ("'NA'", "'QR'", "missing_key"),
        ("'1'", "'QR '", "too_long"),
    ],
)
def test_invalid_rows_raise_or_are_dropped_or_quarantined(spark, year, state, fault):
    query = f"""VALUES ({year}, '1', {state}), (' +07', '2', '😀é')
                AS given(nu_ano_censo, co_entidade, sg_uf)"""
    conformed_df = conform_columns(spark.sql(query), ESCOLAS.columns)
    with pytest.raises(PySparkException, match=fault):
        cast_typed(conformed_df, ESCOLAS).count()
    assert count_rows(
        cast_typed(conformed_df, ESCOLAS, "drop"), "nu_ano_censo", "sg_uf"
    ) == {(7, "😀é"): 1}
    assert [
        row.faults[0].fault for row in faulty_rows(conformed_df, ESCOLAS).collect()
    ] == [fault]


def test_count_table_allows_null_keys(spark):
    conformed_df = conform_columns(
        spark.sql("SELECT '5' AS qt_tur_bas"), TURMAS.columns
    )
    typed_df = stamp_loaded_at(cast_typed(conformed_df, TURMAS), NOON)
    assert count_rows(typed_df, "co_entidade", "qt_tur_bas", "_loaded_at") == {
        (None, 5, NOON): 1
    }
