"""Sort, rank, label and format the gold table for reports and the dashboard."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from rollcall.census import LABELS, STATE, YEAR
from rollcall.functions.display import (
    format_thousands,
    format_one_decimal,
    format_trimmed_decimal,
)
from rollcall.functions.literals import to_named_columns
from rollcall.operators.ordering import rank_rows, top_k
from rollcall.plans.dashboard_page import render_page
from rollcall.plans.indicators import COLUMNS, indicator_table
from rollcall.session import checkpoint, map_concurrently, new_scratch_path
from rollcall.sources.storage import Folder

log = logging.getLogger(__name__)

DASHBOARD_FILE = "dashboard.html"

# Report headings of the gold columns, in column order.
HEADINGS = (
    "Ano",
    "UF",
    "Dependência",
    "Localização",
    "Total Escolas",
    "Total Turmas",
    "Total Matrículas",
    "% Internet",
    "% Banda Larga",
    "% Água",
    "% Energia",
    "% Acessibilidade",
    "% Conectadas",
    "Turmas/Escola",
    "Alunos/Escola",
    "Alunos/Turma",
)

# Within each year, gold rows are sorted by these metrics in descending order.
RANKED_BY = ("media_alunos_escola", "pct_escolas_conectadas", "pct_com_acessibilidade")


def gold_sort_order() -> list[Column]:
    return _with_tiebreakers(asc_nulls_last(YEAR), *map(desc_nulls_last, RANKED_BY))


def school_size_sort_order() -> list[Column]:
    return _with_tiebreakers(desc_nulls_last("media_alunos_escola"))


def _with_tiebreakers(*order: Column) -> list[Column]:
    return [*order, *map(asc_nulls_last, COLUMNS)]


def preview(gold: DataFrame, n_rows: int = 3) -> DataFrame:
    """Return the first ``n_rows`` rows in gold sort order, which starts at the earliest year."""
    return top_k(gold, gold_sort_order(), n_rows).select("rank", *COLUMNS)


def format_report(gold: DataFrame, *passthrough: str) -> DataFrame:
    """Select the ``passthrough`` columns, then each gold column as display text under its heading."""
    display_exprs = [
        (
            f"coalesce({column}, '0')"
            if column in (STATE, *LABELS)
            else format_trimmed_decimal(column)
        )
        for column in COLUMNS
    ]
    return gold.select(
        *passthrough,
        *to_named_columns(**dict(zip(HEADINGS, display_exprs, strict=True))),
    )


def write_dashboard(gold: DataFrame, output_dir: str, n_groups: int = 3) -> DataFrame:
    """Write ``dashboard.html`` on the groups with the most pupils per school; return its cards."""
    top_groups = checkpoint(top_k(gold, school_size_sort_order(), n_groups))
    cards = top_groups.selectExpr(
        "rank",
        YEAR,
        f"coalesce({STATE}, '0') AS {STATE}",
        *LABELS,
        "coalesce(media_alunos_escola, 0D) AS media_alunos_escola",
        f"{format_thousands('total_escolas')} AS escolas_text",
        f"{format_thousands('total_matriculas')} AS matriculas_text",
        f"{format_one_decimal('razao_alunos_turma')} AS alunos_turma_text",
        "pct_com_acessibilidade",
        "pct_escolas_conectadas",
    )
    sections = cards.orderBy("rank"), format_report(top_groups.orderBy("rank"))
    card_rows, table_rows = map_concurrently(
        gold.sparkSession, lambda df: df.take(n_groups), sections
    )
    page = render_page(card_rows, HEADINGS, table_rows)
    Folder(gold.sparkSession, output_dir).write_text(DASHBOARD_FILE, page)
    log.info("Wrote %s/%s", output_dir, DASHBOARD_FILE)
    return cards


def dashboard_top_three(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the dashboard and return cards for the top three groups by pupils per school in any year."""
    output_dir = warehouse_dir or new_scratch_path(spark, "dashboard")
    return write_dashboard(indicator_table(spark, data_dir), output_dir)


def indicator_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three rows of the gold table, as shown at the end of a run."""
    return preview(indicator_table(spark, data_dir))


def order_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table ranked by year, then by pupils per school in descending order.

    Stored tables and BI tools do not preserve row order, so it is recorded in ``position``.
    """
    return rank_rows(indicator_table(spark, data_dir), gold_sort_order()).select(
        "position", *COLUMNS
    )


def indicator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the formatted gold table to one row per cell: ``position``, ``label``, ``display``."""
    report = format_report(order_indicators(spark, data_dir), "position")
    return report.unpivot("position", None, "label", "display")
