"""Render the dashboard as a self-contained HTML page."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from html import escape
from string import Template

from pyspark.sql import Row

_PAGE_TEMPLATE = Template("""\
<!doctype html>
<html lang="pt-BR">
<meta charset="utf-8">
<meta name="viewport" content="width=device-width">
<title>Redes com mais alunos por escola</title>
<style>
  html { color-scheme: light dark; font: 1rem/1.5 system-ui, sans-serif; }
  body { max-width: 80rem; margin: 2rem auto; padding: 0 1rem; }
  main { display: flex; flex-wrap: wrap; gap: 1rem; margin-bottom: 2rem; }
  article { flex: 1 1 18rem; padding: 0 1rem; border: 1px solid #8886; border-radius: .5rem; }
  article strong { font-size: 2rem; }
  dl { display: grid; grid-template-columns: 1fr auto; }
  dd, td, th { text-align: right; font-variant-numeric: tabular-nums; }
  table { display: block; overflow-x: auto; border-collapse: collapse; font-size: .875rem; }
  td, th { padding: .25rem .5rem; border-bottom: 1px solid #8886; }
</style>
<h1>Redes com mais alunos por escola</h1>
<main>
$cards</main>
<table>
<thead>$headings</thead>
<tbody>
$rows
</tbody>
</table>
</html>
""")

_CARD_TEMPLATE = Template("""\
<article>
  <h2>$rank. $sg_uf, $nu_ano_censo</h2>
  <p>$ds_dependencia, $ds_localizacao</p>
  <p><strong>$media_alunos_escola</strong> alunos por escola</p>
  <dl>
    <dt>Escolas</dt><dd>$escolas_text</dd>
    <dt>Matrículas</dt><dd>$matriculas_text</dd>
    <dt>Alunos por turma</dt><dd>$alunos_turma_text</dd>
    <dt>Escolas acessíveis</dt><dd>$pct_com_acessibilidade%</dd>
    <dt>Escolas conectadas</dt><dd>$pct_escolas_conectadas%</dd>
  </dl>
</article>
""")


def render_page(
    cards: Sequence[Row], headings: Sequence[str], rows: Sequence[Row]
) -> str:
    return _PAGE_TEMPLATE.substitute(
        cards="".join(map(_render_card, cards)),
        headings=_render_table_row("th", headings),
        rows="\n".join(_render_table_row("td", row) for row in rows),
    )


def _render_card(card: Row) -> str:
    return _CARD_TEMPLATE.substitute(
        {name: escape(str(value)) for name, value in card.asDict().items()}
    )


def _render_table_row(tag: str, cells: Iterable[str]) -> str:
    return (
        "<tr>" + "".join(f"<{tag}>{escape(cell)}</{tag}>" for cell in cells) + "</tr>"
    )
