"""End-to-end CLI tests, from input files to the dashboard. All files are synthetic test data."""

import uuid

import pytest

from rollcall.cli import main
from rollcall.sources import jdbc
from tests.helpers import count_rows, school, settings, write_dataset, build_zip

SCHOOLS_CSV = (
    "NU_ANO_CENSO;CO_ENTIDADE;SG_UF;TP_SITUACAO_FUNCIONAMENTO\n{year};1;QR;1\n"
)
CLASSES_CSV = "NU_ANO_CENSO;CO_ENTIDADE;QT_TUR_BAS\n{year};1;4\n"
ENROLMENTS_CSV = "NU_ANO_CENSO;CO_ENTIDADE;QT_MAT_BAS\n{year};1;{n}\n{year};;9\n"


def release(**values):
    templates = {
        "ed_basica.csv": SCHOOLS_CSV,
        "turmas.csv": CLASSES_CSV,
        "matricula.csv": ENROLMENTS_CSV,
    }
    return build_zip(
        {name: template.format(**values) for name, template in templates.items()}
    )


@pytest.fixture
def prefix():
    return f"t{uuid.uuid4().hex}_"


@pytest.fixture
def rollcall(spark, tmp_path, prefix):
    common_args = ["--warehouse", f"{tmp_path}/warehouse", "--catalog-prefix", prefix]
    return lambda *args: main([*args, *common_args])


@pytest.fixture
def enrolment(spark, prefix):
    def get_enrolment_by_year():
        rows = spark.table(f"{prefix}gold.indicators").collect()
        return {row.nu_ano_censo: row.total_matriculas for row in rows}

    return get_enrolment_by_year


def test_csv_load_is_atomic(rollcall, enrolment, tmp_path):
    def load_csvs(**csv_by_table):
        for table, text in csv_by_table.items():
            (tmp_path / f"{table}.csv").write_text(text)
        return rollcall(
            "load", *(f"{table}={tmp_path}/{table}.csv" for table in csv_by_table)
        )

    assert rollcall("setup") == 0 and enrolment() == {}
    initial_csvs = {
        "escolas": SCHOOLS_CSV.format(year=2024),
        "matriculas": ENROLMENTS_CSV.format(year=2024, n=80),
    }
    assert load_csvs(**initial_csvs) == 0
    assert enrolment() == {2024: 80}
    assert load_csvs(turmas="", matriculas=ENROLMENTS_CSV.format(year=2024, n=90)) == 1
    assert enrolment() == {2024: 80}

    assert rollcall("dashboard") == 0
    assert "1. QR, 2024" in (tmp_path / "warehouse" / "dashboard.html").read_text()


def test_local_archives_load_once_and_are_available_to_jobs(
    spark, rollcall, warehouse, tmp_path
):
    for year in (2023, 2024):
        (tmp_path / f"{year}.zip").write_bytes(release(year=year, n=(year - 2022) * 50))
        assert rollcall("load-archives", f"{tmp_path}/*.zip") == 0
    assert count_rows(warehouse.read("silver.matriculas"), "qt_mat_bas") == {
        (50,): 1,
        (100,): 1,
        (9,): 2,
    }
    assert count_rows(warehouse.read("raw.turmas"), "nu_ano_censo") == {("2024",): 1}

    output_path = f"{tmp_path}/jumps"
    assert (
        main(
            [
                "job",
                "enrolment_jumps",
                "--data",
                warehouse.folder.uri,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert count_rows(spark.read.parquet(output_path)) == {
        (2024, 1, 50, 100, "up", 2.0): 1
    }


def test_full_run_reports_failed_checks_and_is_idempotent(
    rollcall, enrolment, warehouse, tmp_path
):
    site = "https://portal.example"
    path = "/microdados_censo_2025.zip"
    data_dir = write_dataset(
        tmp_path / "data",
        index_pages=[{"page_id": 1, "site": site, "html": f"<a href={path}>x</a>"}],
        release_zips=[
            {"archive_id": 7, "url": site + path, "content": release(year=2024, n=80)}
        ],
    )
    for _ in range(2):
        assert rollcall("run", "--data", data_dir) == 0
        assert enrolment() == {2024: 80}
        assert warehouse.read("raw.matriculas").count() == 2
        assert warehouse.read("silver.matriculas").count() == 2
    failed_checks_df = warehouse.read("audit.quality_checks").filter("NOT passed")
    assert count_rows(failed_checks_df, "table_name", "check_name") == {
        ("matriculas", "school_id_not_null"): 1
    }
    assert count_rows(warehouse.read("audit.releases"), "year", "status") == {
        (2025, "ok"): 1
    }
    assert (tmp_path / "warehouse" / "dashboard.html").exists()


def test_update_uses_fallback_host_and_requires_complete_release(
    rollcall, enrolment, warehouse, tmp_path, caplog
):
    def prepare_crawl_args(name, content):
        download = {
            "archive_id": 7,
            "url": "https://mirror.example/2025.zip",
            "content": content,
        }
        page = {"page_id": 1, "site": "https://portal.example", "html": "closed"}
        data_dir = write_dataset(
            tmp_path / name, index_pages=[page], release_zips=[download]
        )
        return "--data", data_dir, "--fallback", "https://mirror.example/{year}.zip"

    valid_args = prepare_crawl_args("sound", release(year=2024, n=80))
    assert rollcall("setup", "--keep-replaced") == 0
    assert rollcall("update", *valid_args) == rollcall("update", *valid_args) == 0
    assert (
        enrolment() == {2024: 80} and warehouse.read("silver.matriculas").count() == 2
    )

    version = warehouse.version
    incomplete_args = prepare_crawl_args(
        "partial", build_zip({"turmas.csv": CLASSES_CSV})
    )
    assert (
        rollcall("update", *incomplete_args) == rollcall("run", *incomplete_args) == 1
    )
    assert (
        "Missing tables: escolas, matriculas." in caplog.text
        and warehouse.version == version
    )

    assert rollcall("withdraw", "7", "--source", "archives") == 0
    assert enrolment() == {}


def test_job_writes_result_to_jdbc_table(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data", escolas=[school(2024, 1), school(2024, 2)]
    )
    database = jdbc.Database(f"jdbc:derby:{tmp_path}/db;create=true")
    with settings(spark, {jdbc.URL_SETTING: database.url}):
        assert (
            main(["job", "indicator_table", "--data", data_dir, "--jdbc-table", "gold"])
            == 0
        )
    result_df = jdbc.read_jdbc_table(spark, database, "gold")
    assert count_rows(result_df, "ds_dependencia", "total_escolas") == {
        ("Não Informado", 2): 1
    }


def test_failure_returns_exit_code_one(rollcall, tmp_path):
    assert rollcall("run", "--data", f"{tmp_path}/nowhere") == 1


def test_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "indicator_table\n    The 16-column gold table" in capsys.readouterr().out
