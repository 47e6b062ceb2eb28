"""Schemas, code labels and flag definitions for the three school-census tables.

Column prefixes: ``co_`` code, ``no_`` name, ``tp_`` category, ``in_`` 0/1 flag, ``qt_`` count and
``ds_`` label.
"""

from __future__ import annotations

from rollcall.functions.flags import all_flags, any_flag, decode_codes
from rollcall.spec import Field, TableSpec

YEAR = "nu_ano_censo"
SCHOOL = "co_entidade"
SCHOOL_NAME = "no_entidade"
STATE = "sg_uf"
MUNICIPALITY = "co_municipio"
ADMIN_TYPE = "tp_dependencia"
LOCATION = "tp_localizacao"
STATUS = "tp_situacao_funcionamento"
KEY = (YEAR, SCHOOL)

# Inclusive range of census years that the quality checks accept.
VALID_YEARS = (2020, 2030)

# Handrails, lift, tactile floors, ramps, wide doorways and tactile signs.
ACCESSIBILITY_FLAGS = (
    "in_acessibilidade_corrimao",
    "in_acessibilidade_elevador",
    "in_acessibilidade_pisos_tateis",
    "in_acessibilidade_rampas",
    "in_acessibilidade_vao_livre",
    "in_acessibilidade_sinalizacao_tatil",
)
# Drinking water, mains water, no power at all, mains power, internet and broadband.
FLAGS = (
    "in_agua_potavel",
    "in_agua_rede_publica",
    "in_energia_inexistente",
    "in_energia_rede_publica",
    "in_internet",
    "in_banda_larga",
    *ACCESSIBILITY_FLAGS,
)

# Infant, primary, secondary, vocational and adult education. They may overlap; "bas" is the total.
EDUCATION_STAGES = ("inf", "fund", "med", "prof", "eja")
COUNT_SUFFIXES = ("bas", *EDUCATION_STAGES)


def _build_count_table_spec(name: str, prefix: str, member_pattern: str) -> TableSpec:
    count_fields = [Field(f"{prefix}_{suffix}", "int") for suffix in COUNT_SUFFIXES]
    fields = (Field(YEAR, "int"), Field(SCHOOL, "bigint"), *count_fields)
    return TableSpec(name, fields, KEY, member_pattern)


ESCOLAS = TableSpec(
    name="escolas",
    fields=(
        Field(YEAR, "int", required=True),
        Field(SCHOOL, "bigint", required=True),
        Field(SCHOOL_NAME, "string", max_length=200),
        Field("co_uf", "int"),
        Field(STATE, "string", max_length=2),
        Field(MUNICIPALITY, "int"),
        Field("no_municipio", "string", max_length=150),
        *(Field(name, "smallint") for name in (ADMIN_TYPE, LOCATION, STATUS, *FLAGS)),
    ),
    key=KEY,
    member_pattern="tabela_escola|ed_basica|microdados.*escolas",
)
TURMAS = _build_count_table_spec("turmas", "qt_tur", "tabela_turma|turmas")
MATRICULAS = _build_count_table_spec("matriculas", "qt_mat", "matricula")

COUNT_TABLES = (TURMAS, MATRICULAS)
TABLES = (ESCOLAS, *COUNT_TABLES)
TABLE_NAMES = [spec.name for spec in TABLES]

# Header names that changed between releases.
HEADER_ALIASES = {"co_turma": "id_turma", "co_matricula": "id_matricula"}

# Display labels for the administration type and location codes.
ADMIN_TYPE_LABELS = {1: "Federal", 2: "Estadual", 3: "Municipal", 4: "Privada"}
LOCATION_LABELS = {1: "Urbana", 2: "Rural"}
UNKNOWN_LABEL = "Não Informado"

# The rest are SQL expressions over a school row, so that DataFrames and stored views share them.
LABELS = {
    "ds_dependencia": decode_codes(ADMIN_TYPE, ADMIN_TYPE_LABELS, UNKNOWN_LABEL),
    "ds_localizacao": decode_codes(LOCATION, LOCATION_LABELS, UNKNOWN_LABEL),
}
IS_ACTIVE = all_flags({STATUS: 1})
IS_RURAL = all_flags({LOCATION: 2})
FEATURES = {
    "internet": all_flags({"in_internet": 1}),
    "broadband": all_flags({"in_banda_larga": 1}),
    "water": all_flags({"in_agua_potavel": 1}),
    "power": all_flags({"in_energia_inexistente": 0}),
    "accessible": any_flag(ACCESSIBILITY_FLAGS),
    "connected": all_flags(
        {"in_internet": 1, "in_banda_larga": 1, "in_energia_inexistente": 0}
    ),
}


def get_count_columns(spec: TableSpec) -> dict[str, str]:
    """Map ``bas`` and each education stage to its column in a count table."""
    return dict(zip(COUNT_SUFFIXES, spec.columns[len(KEY) :], strict=True))


def get_count_column_renames(spec: TableSpec) -> dict[str, str]:
    """Map count columns to ``qt_bas`` .. ``qt_eja``, so both count tables share a result schema."""
    return {
        column: f"qt_{suffix}" for suffix, column in get_count_columns(spec).items()
    }
