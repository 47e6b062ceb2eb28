"""Generator for a small census dataset in which almost every row is an edge case.

All data is synthetic, including the malformed files, archives and pages. Values are sampled from
short lists so that duplicate keys and ties are common.
"""

import csv
import io
import zipfile
from datetime import datetime, timedelta
from random import Random

from rollcall.census import ESCOLAS, FLAGS, MATRICULAS, TABLES, TURMAS
from tests.helpers import build_zip

YEARS = [2019, 2020, 2021, 2021, 2022, 2023, 2023, 2024, 2024, 2026, 2031]
SCHOOLS = [*range(1, 25), 7, 7, 7, 7, 7, 7, -3, 0, 2**62]
NAMES = [
    *(
        "Escola Sé",
        "escola se",
        "ESCOLA  SÉ",
        "Escola\tSé ",
        "Escola Sés",
        "Escol Sé",
        "Escola éS",
    ),
    *(
        "a",
        "b",
        "ab",
        "aa",
        "aaa",
        'O "Ninho"; anexo',
        "duas\r\nlinhas",
        " ",
        "",
        "NA",
        None,
    ),
    "n" * 200,
]
COUNTS = [None, -5, 0, 0, 1, 2, 3, 8, 16, 20, 40, 200, 201, 403, 2**31 - 1]
BAD_NUMBERS = [
    "1.0",
    " ",
    "x",
    "1e3",
    "1 2",
    "+",
    "--1",
    "\x011",
    "1\xa0",
    "1;2",
    "9" * 19,
    "na",
]
# Several time zones skip an hour on this night when daylight saving time starts.
TIMESTAMPS = [
    datetime(2026, 3, 8, 1, 30) + timedelta(seconds=seconds)
    for seconds in (0, 0, 1800, 3600, 3600.000001, 7200, 81000, -40 * 86400)
]
SITES = [f"https://{name}.example" for name in "abcdefghijkl"]
PATHS = [
    f"/dados_abertos/microdados_censo_{year}.zip" for year in (2021, 2022, 2024, 2026)
]
MEMBERS = {
    ESCOLAS: [
        "Tabela_Escola_1.CSV",
        "ed_basica/turmas.csv",
        "microdados/DADOS/escolas.csv",
    ],
    TURMAS: ["TURMAS.csv", "edição/tabela_turma.csv", "../turmas_b.csv"],
    MATRICULAS: ["z_matricula.csv", "MATRICULA_SUL.CSV", "matricula/a.csv"],
}
OTHER_MEMBERS = [
    "d/",
    "escolas.csv",
    "matrículas.csv",
    "turmas.csv.bak",
    "escolas/microdados.csv",
]
LINKS = [
    '<a href="{path}">Baixar</a>',
    "<A class=x HREF='{site}{path}' >  2029 </A >",
    '<a title="a > b" data-href="/no" href = {path}><b> Censo </b>&nbsp;<!-- </a> --> x&amp;y</a>',
    '<a href="https://a.example{path}"><img alt=">"></a>',
    '<!-- <a href="/microdados_censo_2029.zip">old</a> -->',
    "<script>let a = '<a href=\"/microdados_censo_2028.zip\">x</a>';</script>",
    "<STYLE media='a>b'>/* <a href=x> */</STYLE>",
    '<a href="/micro">dados do CENSO 120255</a>',
    '<a href="/microdados">um\ncenso 2027</a>',
    '<a href="HTTP://m.example/censo?microdados&amp;ano=2009">&#50;010</a>',
    '<a name="top">no address</a><abbr href="/x">no link</abbr><a href="">1 < 2</a>',
    '<p title="<a href=/hidden>">text</p>',
]


def tables(seed):
    rng = Random(seed)
    data = {}
    for spec in TABLES:
        data[spec.name] = _add_timestamps_and_duplicates(
            rng, [_make_typed_row(rng, spec) for _ in range(220)]
        )
        resent_rows = [
            {**_to_raw_row(rng, row), "load_id": 40} for row in data[spec.name][:25]
        ]
        new_rows = [
            {
                **_text(rng, spec, faults=0.3 if load_id % 4 == 0 else 0),
                "load_id": load_id,
            }
            for load_id in rng.choices([*range(-2, 12), 3, 3, 3, 3, 3], k=200)
        ]
        data[f"raw_{spec.name}"] = _add_timestamps_and_duplicates(
            rng, resent_rows + new_rows
        )
    data["csv_files"] = [_make_delivered_file(rng, file_id) for file_id in range(45)]
    data["release_zips"] = _make_archives(rng)
    data["index_pages"] = [
        _make_page(rng, page_id) for page_id in rng.sample(range(100), 40)
    ]
    return data


def _add_timestamps_and_duplicates(rng, rows):
    rows = [{**row, "_loaded_at": rng.choice(TIMESTAMPS)} for row in rows]
    rows += rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _make_typed_row(rng, spec):
    pick = rng.choice
    if spec is not ESCOLAS:
        key = [pick([*YEARS, None]), pick([*SCHOOLS, 99, None, None])]
        return dict(zip(spec.columns, [*key, *rng.choices(COUNTS, k=6)]))
    values = [
        *(pick(YEARS), pick(SCHOOLS), pick(NAMES), pick([61, None])),
        *(
            pick(["QR", "QR", "QR", "qr", "É", None]),
            pick([1, 1, 1, 2, 3, 4, 5, 6, None]),
        ),
        *(pick(["Vila", "vila", "Água", None]), pick([1, 2, 3, 3, 3, 4, 9, None])),
        *(pick([1, 1, 2, 0, None]), pick([1, 1, 1, 1, 2, 3, None])),
        *rng.choices([0, 0, 1, 1, 1, 9, None], k=len(FLAGS) - 5),
        *rng.choices([0, 0, 0, 0, 0, 1, None], k=5),
    ]
    return dict(zip(spec.columns, values))


def _to_raw_row(rng, row):
    def format_value(value):
        if value is None:
            return rng.choice([None, "", "NA", "#N/A N/A", "null"])
        if isinstance(value, int):
            template = rng.choice(
                ["{}", "{}", "{}", " {}\t", "{:+}", "{:030}", "\x0b{}\n"]
            )
            return template.format(value)
        return value

    return {name: format_value(value) for name, value in row.items()}


def _text(rng, spec, faults):
    row = _to_raw_row(rng, _make_typed_row(rng, spec))
    while rng.random() < faults:
        column = rng.choice([*spec.columns, *spec.key])
        row[column] = rng.choice(
            [*BAD_NUMBERS, "32768", "-2147483649", "NA", "é" * 201]
        )
    return row


def _make_csv(rng, spec, faults):
    if rng.random() < 0.05:
        return rng.choice([b"", b"\r\n\n"])
    columns = [name for name in spec.columns if name in spec.key or rng.random() < 0.9]
    columns += rng.sample(
        ["co_turma", "ID_TURMA", "co_matricula", "x;y", "", "extra"], 2
    )
    rng.shuffle(columns)
    duplicate_columns = rng.sample(columns, rng.choice([0, 0, 1]))
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, delimiter=";", lineterminator=line_ending, quoting=quoting
    )
    buffer.write(rng.choice(["", line_ending]))
    header = [
        rng.choice([name, name.upper(), f" {name}\t"])
        for name in columns + duplicate_columns
    ]
    writer.writerow(header)
    for _ in range(rng.choice([0, 3, 8, 15])):
        row = _text(rng, spec, faults)
        fields = [row.get(name, "?") for name in columns] + ["second"] * len(
            duplicate_columns
        )
        truncated = (
            fields[: rng.randrange(1, len(fields))] if spec is not ESCOLAS else fields
        )
        writer.writerow(rng.choice([fields] * 6 + [[*fields, ""], truncated]))
        buffer.write(rng.choice(["", "", "", line_ending]))
    return (
        buffer.getvalue().removesuffix(rng.choice(["", line_ending])).encode("latin-1")
    )


def _make_delivered_file(rng, file_id):
    spec = rng.choice(TABLES)
    return {
        "file_id": file_id,
        "delivery_id": rng.randrange(16),
        "table_name": rng.choice([spec.name] * 8 + [spec.name.title(), "docentes"]),
        "content": None if file_id == 5 else _make_csv(rng, spec, faults=0.01),
    }


def _make_archives(rng):
    archives, members = [], {}
    for archive_id in rng.sample(range(100), 50):
        if not members or rng.random() < 0.7:
            member_specs = [
                (name, s) for s in TABLES for name in MEMBERS[s] if rng.random() < 0.55
            ]
            member_specs += [(name, TURMAS) for name in rng.sample(OTHER_MEMBERS, 2)]
            rng.shuffle(member_specs)
            members = {
                name: _make_csv(rng, spec, faults=0.005) for name, spec in member_specs
            }
        valid_zip = build_zip(
            members, rng.choice([zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
        )
        content = rng.choice(
            [valid_zip] * 16 + [None, b"", b"<html>404</html>", valid_zip[:-30]]
        )
        url = rng.choice(SITES[:1] * 3 + SITES[:9]) + rng.choice(PATHS)
        download = {
            "archive_id": archive_id,
            "url": url,
            "fetched_at": rng.choice(TIMESTAMPS),
        }
        archives.append({**download, "content": content})
    return archives


def _make_page(rng, page_id):
    site = rng.choice(SITES)
    links = rng.choices(LINKS, k=rng.choice([0, 1, 3, 6]))
    html = " ".join(link.format(site=site, path=rng.choice(PATHS)) for link in links)
    html = None if rng.random() < 0.15 else html
    return {
        "page_id": page_id,
        "site": site,
        "fetched_at": rng.choice(TIMESTAMPS),
        "html": html,
    }
