"""The file and page jobs done the slow way: Python's own parsers, and one load after another.

Each function in :data:`JOBS` takes a dataset folder and returns the rows of the job of its name.
"""

import csv
import io
import re
import tempfile
import zipfile
import zlib
from collections import Counter, defaultdict
from contextlib import suppress
from html.parser import HTMLParser

from rollcall.census import COUNT_SUFFIXES, TABLES
from rollcall.functions.values import MISSING_TOKENS
from rollcall.plans.indicators_sql import INDICATOR_TABLE
from tests.helpers import read_rows, run_sql, write_dataset

JOBS = {}
SPECS = {spec.name: spec for spec in TABLES}
ALIASES = {"co_turma": "id_turma", "co_matricula": "id_matricula"}
INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}


def job(columns):
    """Register a generator of tuples as a job with the given space-separated columns."""

    def register(generate):
        def rows(folder):
            return [
                dict(zip(columns.split(), row, strict=True)) for row in generate(folder)
            ]

        JOBS[generate.__name__] = rows
        return rows

    return register


def records(content):
    text = io.StringIO((content or b"").decode("latin-1"), newline="")
    return [record for record in csv.reader(text, delimiter=";") if record]


def parse_csv_rows(content, table):
    header, *body = records(content) or [[]]
    names = [name.strip().lower() for name in header]
    rows = []
    for record in body:
        if len(record) <= len(names):
            cells = dict(reversed(list(zip(names, record + [""] * len(names)))))
            values = {column: cells.get(column, "") for column in SPECS[table].columns}
            rows.append(
                {c: None if v in MISSING_TOKENS else v for c, v in values.items()}
            )
    return rows


def cast_row(row, table):
    """The typed row, or None if it is faulty."""
    typed = {}
    for field in SPECS[table].fields:
        value = row[field.name]
        if value is None:
            if field.required:
                return None
        elif field.is_text:
            if len(value) > field.max_length:
                return None
        else:
            if not re.fullmatch(r"\s*[+-]?\d+\s*", value, re.ASCII):
                return None
            value = int(value)
            limit = 2 ** (INTEGER_BITS[field.type] - 1)
            if not -limit <= value < limit:
                return None
        typed[field.name] = value
    return typed


def apply_load(silver, files, load_id):
    """Apply (table, content) files to ``silver``. Returns the verdict, rows read, rows deleted."""
    batch = defaultdict(list)
    for table, content in files:
        batch[table] += [cast_row(row, table) for row in parse_csv_rows(content, table)]
    read = {table: len(rows) for table, rows in batch.items()}
    deleted = Counter()
    if not all(records(content) for _, content in files) or not all(
        map(all, batch.values())
    ):
        return False, read, deleted
    for table, rows in batch.items():
        keys = {key for row in rows if None not in (key := _key(row))}
        kept = [row for row in silver[table] if _key(row) not in keys]
        deleted[table] = len(silver[table]) - len(kept)
        silver[table] = kept + [{**row, "load_id": load_id} for row in rows]
    return True, read, deleted


def _key(row):
    return row["nu_ano_censo"], row["co_entidade"]


class Archive:
    def __init__(self, row):
        self.id, self.url = row["archive_id"], row["url"]
        try:
            self.zip = zipfile.ZipFile(io.BytesIO(row["content"] or b""))
        except zipfile.BadZipFile:
            self.zip = None
        self.names = self.zip.namelist() if self.zip else []
        self.matches = {
            t: [n for n in self.names if self._feeds(n.lower(), t)] for t in SPECS
        }
        self.files = {
            t: self._read(names[0]) for t, names in self.matches.items() if names
        }
        self.status = (
            "ok" if len(self.files) == 3 else "incomplete" if self.zip else "unreadable"
        )

    def _read(self, name):
        """A damaged member reads as empty, which is unreadable."""
        with suppress(zipfile.BadZipFile, zlib.error):
            return self.zip.read(name)
        return b""

    @staticmethod
    def _feeds(path, table):
        words = {
            "escolas": ["tabela_escola", "ed_basica"],
            "turmas": ["tabela_turma", "turmas"],
            "matriculas": ["matricula"],
        }[table]
        by_old_name = (
            table == "escolas" and "escolas" in path.partition("microdados")[2]
        )
        return path.endswith(".csv") and (
            by_old_name or any(word in path for word in words)
        )


def archives(folder):
    rows = read_rows(folder, "release_zips")
    return [
        Archive(row)
        for row in sorted(rows, key=lambda r: (r["fetched_at"], r["archive_id"]))
    ]


class LinkParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.found, self._open, self._text = [], [], ""
        self.feed(html or "")
        self.close()
        self._end_of_text()

    def _end_of_text(self):
        for link in self._open:
            link[1] += self._text.strip()
        self._text = ""

    def handle_data(self, data):
        self._text += data

    def handle_comment(self, data):
        self._end_of_text()

    def handle_starttag(self, tag, attrs):
        self._end_of_text()
        if tag == "a" and "href" in dict(attrs):
            self.found.append([dict(attrs)["href"] or "", ""])
            self._open.append(self.found[-1])

    def handle_endtag(self, tag):
        self._end_of_text()
        if tag == "a":
            self._open = []


def pages(folder):
    """The pages, oldest first, each with its ``candidates`` as (pos, url, year)."""
    rows = sorted(
        read_rows(folder, "index_pages"), key=lambda r: (r["fetched_at"], r["page_id"])
    )
    for page in rows:
        page["candidates"] = []
        for pos, (href, text) in enumerate(LinkParser(page["html"]).found):
            lines = (href + text).lower().split("\n")
            year = re.search("20[12][0-9]", href + text)
            if year and any("microdados" in line and "censo" in line for line in lines):
                url = href if href[:4] == "http" else page["site"] + href
                page["candidates"].append((pos, url, int(year.group())))
    return rows


def _select_latest_link(page):
    return max(
        page["candidates"], key=lambda link: link[2], default=(None, None, None)
    )[1:]


@job("page_id pos href text")
def extract_links(folder):
    for page in read_rows(folder, "index_pages"):
        for pos, link in enumerate(LinkParser(page["html"]).found):
            yield page["page_id"], pos, *link


@job("page_id pos url year")
def release_candidates(folder):
    return [
        (page["page_id"], *link)
        for page in pages(folder)
        for link in page["candidates"]
    ]


@job("page_id site candidates url year")
def latest_release(folder):
    return [
        (p["page_id"], p["site"], len(p["candidates"]), *_select_latest_link(p))
        for p in pages(folder)
    ]


@job("site url year pages first_seen last_seen still_listed downloads")
def release_link_audit(folder):
    downloads = Counter(row["url"] for row in read_rows(folder, "release_zips"))
    sightings, newest = defaultdict(list), {}
    for page in pages(folder):
        newest[page["site"]] = page["page_id"]
        for _, url, year in page["candidates"]:
            sightings[page["site"], url].append(
                (year, page["page_id"], page["fetched_at"])
            )
    for (site, url), seen in sightings.items():
        years, ids, times = zip(*seen)
        span = min(times), max(times)
        yield site, url, max(years), len(set(ids)), *span, newest[
            site
        ] in ids, downloads[url]


@job("site year url page_id first_seen pages")
def stream_latest_release(folder):
    by_site = defaultdict(list)
    for page in pages(folder):
        if page["candidates"]:
            by_site[page["site"]].append(page)
    for site, listing in by_site.items():
        year = max(_select_latest_link(page)[1] for page in listing)
        first, *others = [
            page for page in listing if _select_latest_link(page)[1] == year
        ]
        yield site, year, _select_latest_link(first)[0], first["page_id"], first[
            "fetched_at"
        ], 1 + len(others)


@job("site url year found_by archive_id status csv_bytes")
def extract_latest_releases(folder):
    return _latest_releases(folder, "{site}/dados_abertos/microdados_censo_{year}.zip")


def _latest_releases(folder, fallback):
    stored = {archive.url: archive for archive in archives(folder)}
    for site, page in {page["site"]: page for page in pages(folder)}.items():
        tries = [(*_select_latest_link(page), "link")] if page["candidates"] else []
        for age in range(5):
            year = page["fetched_at"].year - age
            if (url := fallback.format(site=site, year=year)) in stored:
                tries.append((url, year, "fallback"))
        if not tries:
            yield site, None, None, None, None, "no_release", None
        elif archive := stored.get(tries[0][0]):
            size = (
                sum(map(len, archive.files.values()))
                if archive.status == "ok"
                else None
            )
            yield site, *tries[0], archive.id, archive.status, size
        else:
            yield site, *tries[0], None, "not_downloaded", None


@job("archive_id table_name member n_bytes")
def route_archive_members(folder):
    for archive in archives(folder):
        for table, content in archive.files.items():
            yield archive.id, table, archive.matches[table][0], len(content)


@job("archive_id table_name url reason")
def missing_archive_members(folder):
    for archive in archives(folder):
        for table in SPECS.keys() - archive.files.keys():
            yield archive.id, table, archive.url, (
                "no_member" if archive.zip else "unreadable"
            )


@job("archive_id table_name pos member routed_member lost_rows")
def skipped_archive_members(folder):
    for archive in archives(folder):
        for table, names in archive.matches.items():
            for name in names[1:]:
                lost = len(parse_csv_rows(archive.zip.read(name), table))
                yield archive.id, table, archive.names.index(name), name, names[0], lost


@job(
    "archive_id table_name nu_ano_censo co_entidade "
    + " ".join(f"qt_{c}" for c in COUNT_SUFFIXES)
)
def scan_zipped_csv(folder):
    for archive in archives(folder):
        for table in archive.files.keys() - {"escolas"}:
            for row in parse_csv_rows(archive.files[table], table):
                yield archive.id, table, *row.values()


@job("archive_id url first_copy_id change")
def republished_archives(folder):
    complete = [archive for archive in archives(folder) if archive.status == "ok"]
    for place, archive in enumerate(complete):
        first = next(other for other in complete if other.files == archive.files)
        earlier = [
            other.files for other in complete[:place] if other.url == archive.url
        ]
        same = earlier and earlier[-1] == archive.files
        change = "unchanged" if same else "revised" if earlier else "first"
        yield archive.id, archive.url, first.id, change


@job("archive_id table_name n_rows school_ids")
def stream_archive_ingest(folder):
    for archive in archives(folder):
        for table, content in archive.files.items():
            if archive.status == "ok" and (rows := parse_csv_rows(content, table)):
                yield archive.id, table, len(rows), len(
                    {r["co_entidade"] for r in rows} - {None}
                )


@job("archive_id status raw_rows live_escolas live_turmas live_matriculas")
def backfill_archives(folder):
    silver = {table: [] for table in SPECS}
    outcomes = {}
    for archive in archives(folder):
        outcomes[archive.id] = archive.status, 0
        if archive.status == "ok":
            accepted, read, _ = apply_load(silver, archive.files.items(), archive.id)
            outcomes[archive.id] = "accepted" if accepted else "rejected", sum(
                read.values()
            )
    live = [Counter(row["load_id"] for row in rows) for rows in silver.values()]
    for archive_id, outcome in outcomes.items():
        yield archive_id, *outcome, *(rows[archive_id] for rows in live)


def census_full_run(folder):
    chosen = {
        row["archive_id"]
        for row in extract_latest_releases(folder)
        if row["status"] == "ok"
    }
    silver = {table: [] for table in SPECS}
    for archive in sorted(archives(folder), key=lambda archive: archive.id):
        if archive.id in chosen:
            apply_load(silver, archive.files.items(), archive.id)
    with tempfile.TemporaryDirectory() as loaded:
        return run_sql(write_dataset(loaded, **silver), INDICATOR_TABLE).to_pylist()


JOBS["census_full_run"] = census_full_run


@job("file_id " + " ".join(SPECS["escolas"].columns))
def scan_csv(folder):
    for file in read_rows(folder, "csv_files"):
        if file["table_name"] == "escolas":
            for row in parse_csv_rows(file["content"], "escolas"):
                yield file["file_id"], *row.values()


@job(
    "table_name file_id nu_ano_censo co_entidade "
    + " ".join(f"qt_{c}" for c in COUNT_SUFFIXES)
)
def conform_columns(folder):
    for file in read_rows(folder, "csv_files"):
        if file["table_name"] in ("turmas", "matriculas"):
            for row in parse_csv_rows(file["content"], file["table_name"]):
                yield file["table_name"], file["file_id"], *row.values()


@job("table_name column_name files")
def normalize_headers(folder):
    files = Counter()
    for file in read_rows(folder, "csv_files"):
        for header in records(file["content"])[:1]:
            files.update(
                {(file["table_name"], name.strip().lower()) for name in header}
            )
    return [(*name, count) for name, count in files.items()]


@job("table_name former_name column_name files")
def rename_aliases(folder):
    for table, name, files in map(dict.values, normalize_headers(folder)):
        if name in ALIASES:
            yield table, name, ALIASES[name], files


@job("file_id table_name readable kept padded skipped")
def skip_bad_lines(folder):
    for file in read_rows(folder, "csv_files"):
        header, *body = records(file["content"]) or [[]]
        padded = sum(len(record) < len(header) for record in body)
        skipped = sum(len(record) > len(header) for record in body)
        kept = len(body) - skipped
        yield file["file_id"], file["table_name"], bool(header), kept, padded, skipped


@job("file_id record_no header_fields record_fields action record_text")
def malformed_csv_records(folder):
    for file in read_rows(folder, "csv_files"):
        header, *body = records(file["content"]) or [[]]
        for number, record in enumerate(body, start=1):
            if len(record) != len(header):
                action = "dropped" if len(record) > len(header) else "padded"
                yield file["file_id"], number, len(header), len(
                    record
                ), action, ";".join(record)


@job("file_id column_name table_name drift position aliased")
def header_drift(folder):
    for file in read_rows(folder, "csv_files"):
        table, found = file["table_name"], records(file["content"])
        if table not in SPECS or not found:
            continue
        written = [name.strip().lower() for name in found[0]]
        names = [ALIASES.get(name, name) for name in written]
        wanted = SPECS[table].columns
        for name in {*names, *wanted}:
            if name not in names:
                yield file["file_id"], name, table, "absent", None, False
            elif name not in wanted or names.count(name) > 1:
                drift = "repeated" if name in wanted else "extra"
                aliased = names.count(name) > written.count(name)
                yield file["file_id"], name, table, drift, names.index(
                    name
                ) + 1, aliased


@job("table_name rows_before files rows_after null_school_ids")
def refresh_raw(folder):
    for table in SPECS:
        files = [
            file
            for file in read_rows(folder, "csv_files")
            if file["table_name"] == table
        ]
        ids = [
            row["co_entidade"]
            for file in files
            for row in parse_csv_rows(file["content"], table)
        ]
        yield table, len(read_rows(folder, f"raw_{table}")), len(files), len(
            ids
        ), ids.count(None)


def apply_all_deliveries(folder):
    """The silver tables after all deliveries, and each delivery's outcome."""
    silver = {table: read_rows(folder, table) for table in SPECS}
    deliveries = defaultdict(list)
    for file in read_rows(folder, "csv_files"):
        if file["table_name"] in SPECS:
            deliveries[file["delivery_id"]].append(
                (file["table_name"], file["content"])
            )
    return silver, {
        load: apply_load(silver, deliveries[load], load) for load in sorted(deliveries)
    }


@job("delivery_id table_name accepted raw_rows deleted inserted")
def load_csv_deliveries(folder):
    for delivery_id, (accepted, read, deleted) in apply_all_deliveries(folder)[
        1
    ].items():
        for table, rows in read.items():
            yield delivery_id, table, accepted, rows, deleted[table], (
                rows if accepted else 0
            )


@job(
    "site table_name found_by archive_id status member raw_rows absent_columns deleted inserted"
    " checks_passed"
)
def daily_release_update(folder):
    fallback = (
        "https://dados.nacional.example/dados_abertos/microdados_censo_{year}.zip"
    )
    sites = list(_latest_releases(folder, fallback))
    silver = {table: read_rows(folder, table) for table in SPECS}
    figures = {}
    for archive in sorted(archives(folder), key=lambda archive: archive.id):
        if archive.id not in {site[4] for site in sites}:
            continue
        if archive.status == "ok":
            accepted, read, deleted = apply_load(
                silver, archive.files.items(), archive.id
            )
        for table, spec in SPECS.items():
            member = next(iter(archive.matches[table]), None)
            figures[archive.id, table] = archive.status, member, None, None, 0, 0, None
            if archive.status != "ok":
                continue
            form = None, None
            for header in records(archive.files[table])[:1]:
                names = [name.strip().lower() for name in header]
                form = read[table], ",".join(c for c in spec.columns if c not in names)
            effect = 0, 0, None
            if accepted:
                keys = [
                    _key(cast_row(r, table))
                    for r in parse_csv_rows(archive.files[table], table)
                ]
                sound = all(
                    s is not None and y in (None, *range(2020, 2031)) for y, s in keys
                )
                effect = deleted[table], read[table], sound
            verdict = "accepted" if accepted else "rejected"
            figures[archive.id, table] = verdict, member, *form, *effect
    for site, _, _, found_by, archive_id, status, _ in sites:
        for table in SPECS:
            nothing = status, None, None, None, 0, 0, None
            yield site, table, found_by, archive_id, *figures.get(
                (archive_id, table), nothing
            )
