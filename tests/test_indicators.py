"""Test the gold table, reports and quality checks against hand-calculated results."""

import pytest
from pyspark.errors import PySparkException

from rollcall.census import ESCOLAS
from rollcall.jobs import discover_jobs
from rollcall.operators.expectations import try_measure
from rollcall.plans import indicators, quality, reports
from tests.helpers import (
    count_rows,
    classes,
    get_physical_plan,
    pupils,
    raw,
    school,
    write_dataset,
)

_COLUMNS = """sg_uf tp_dependencia tp_localizacao tp_situacao_funcionamento in_agua_potavel
    in_energia_inexistente in_internet in_banda_larga in_acessibilidade_rampas""".split()
_SCHOOLS = [
    (2023, 1, "SP", 2, 1, 1, 1, 0, 0, 0, 0),
    (2024, 1, "SP", 2, 1, 1, 1, 0, 1, 1, 1),
    (2024, 2, "SP", 2, 1, 1, 0, 0, 1, 0, None),
    (2024, 3, "SP", 2, 1, 1, None, None, 0, 0, 0),
    (2024, 4, "SP", 2, 1, 2, 1, 0, 1, 1, 1),
    (2024, 5, "<b", 4, 2, 1, 1, 0, 1, 1, 0),
    (2024, 6, "BA", 9, 1, 1, 1, 1, 1, 1, 0),
    (2024, 7, "BA", None, 1, 1, 0, 0, 0, 0, 1),
]
_CLASSES_IN_2024 = [
    (1, 10),
    (2, 5),
    (4, 99),
    (5, 2),
    (5, 3),
    (6, 0),
    (99, 7),
    (None, 1),
]
_ENROLMENTS_IN_2024 = [(1, 300), (2, 101), (4, 999), (5, 5000), (6, 20)]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("worked"),
        escolas=[school(*row[:2], **dict(zip(_COLUMNS, row[2:]))) for row in _SCHOOLS],
        turmas=[
            classes(2023, 1, 200),
            *(classes(2024, *row) for row in _CLASSES_IN_2024),
        ],
        matriculas=[
            pupils(2023, 1, 201),
            *(pupils(2024, *row) for row in _ENROLMENTS_IN_2024),
        ],
    )


def test_gold_table_has_expected_values_and_order(spark, worked_dir):
    rows = sorted(count_rows(reports.order_indicators(spark, worked_dir)))
    assert [row[:8] for row in rows] == [
        (1, 2023, "SP", "Estadual", "Urbana", 1, 200, 201),
        (2, 2024, "<b", "Privada", "Rural", 1, 5, 10000),
        (3, 2024, "SP", "Estadual", "Urbana", 3, 15, 401),
        (4, 2024, "BA", "Não Informado", "Urbana", 1, 0, 20),
        (5, 2024, "BA", "Não Informado", "Urbana", 1, None, None),
    ]
    assert [row[8:] for row in rows] == [
        (0, 0, 100, 100, 0, 0, 200, 201, 1.01),
        (200, 200, 200, 200, 0, 200, 5, 10000, 2000),
        (66.67, 33.33, 33.33, 66.67, 33.33, 33.33, 5, 133.67, 26.73),
        (100, 100, 100, 0, 0, 0, 0, 20, None),
        (0, 0, 0, 100, 100, 0, None, None, None),
    ]


def test_dashboard_renders_escaped_cards_and_full_table(spark, worked_dir, tmp_path):
    reports.dashboard_top_three(spark, worked_dir, str(tmp_path))
    html = (tmp_path / reports.DASHBOARD_FILE).read_text(encoding="utf-8")
    assert (html.count("<article>"), html.count("<th>"), html.count("<td>")) == (
        3,
        16,
        48,
    )
    assert (
        html.index("1. &lt;b, 2024")
        < html.index("2. SP, 2023")
        < html.index("3. SP, 2024")
    )
    assert (
        "<dd>10.000</dd>" in html
        and "<td>133.67</td>" in html
        and "<th>% Água</th>" in html
    )


def test_duplicate_join_keys_are_weighted_without_row_explosion(spark):
    duplicate_keys_df = spark.range(100_000).selectExpr(
        "2024 AS nu_ano_censo", "1L AS co_entidade"
    )
    escolas_df = duplicate_keys_df.selectExpr(
        "*", *(f"1 AS {name}" for name in ESCOLAS.columns[2:])
    )
    turmas_df = duplicate_keys_df.selectExpr("*", "2 AS qt_tur_bas")
    matriculas_df = duplicate_keys_df.selectExpr("*", "5 AS qt_mat_bas")
    gold_row = indicators.indicators(
        escolas_df.limit(1000), turmas_df, matriculas_df
    ).first()
    assert (
        gold_row.total_escolas,
        gold_row.total_turmas,
        gold_row.razao_alunos_turma,
    ) == (1, 2 * 10**13, 2.5)


def test_gold_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(indicators.indicator_table(spark, sample_dir))
    assert "EqualNullSafe(tp_situacao_funcionamento,1)" in plan
    assert "no_entidade" not in plan and "qt_mat_eja" not in plan


@pytest.mark.parametrize(
    "name, operator",
    [
        ("indicator_preview", "TakeOrderedAndProject"),
        ("most_crowded_schools", "row_number(), 3, Partial"),
        ("deduplicate_schools", "partial_min"),
        ("scan_csv", "EqualTo(table_name,escolas)"),
    ],
)
def test_plan_reduces_rows_before_shuffle_and_stays_in_jvm(
    spark, sample_dir, name, operator
):
    plan = get_physical_plan(discover_jobs()[name](spark, sample_dir))
    assert operator in plan
    assert not any(
        slow_operator in plan
        for slow_operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_unreadable_table_fails_checks_without_blocking_other_tables(
    spark, tmp_path, caplog
):
    keys = [(2019, 1), (2020, 2), (2030, None), (2031, 4), (None, 5)]
    rows = [classes(*key, 1) for key in keys]
    data_dir = write_dataset(
        tmp_path, turmas=rows, raw_turmas=[raw(1, row) for row in rows]
    )
    # Deliberately write invalid Parquet to simulate a corrupt file.
    (tmp_path / "escolas.parquet" / "part-0.parquet").write_text("broken")

    report_df = quality.quality_report(spark, data_dir)
    assert count_rows(
        report_df, "table_name", "observed", "passed", "table_passed", "all_passed"
    ) == {
        ("escolas", None, False, False, False): 3,
        ("turmas", 5, True, False, False): 1,
        ("turmas", 1, False, False, False): 1,
        ("turmas", 2, False, False, False): 1,
        ("matriculas", 0, True, True, False): 3,
    }
    assert (
        "Cannot read escolas" in caplog.text
        and "turmas fails year_in_range" in caplog.text
    )


def test_job_failure_is_not_treated_as_unreadable_table(spark):
    with pytest.raises(PySparkException, match="cancelled"):
        try_measure(
            "sound", lambda: spark.range(1), ["count(raise_error('cancelled'))"]
        )
