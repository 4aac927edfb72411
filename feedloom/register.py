"""Feed specs, table schemas and validation rules for the register of cultural venues.

Column names are in Spanish to match the feeds: *provincia* is province, *localidad* town, *nombre* name,
*domicilio* address, *cp* postcode, *pantallas* screens, *butacas* seats, *fuente* data provider,
*espacio_incaa* "is a venue of the national film institute (INCAA)", *creado* load timestamp and *cant_* "number of".
"""

from __future__ import annotations

import datetime as dt

from feedloom.errors import LayoutError
from feedloom.operators.conform import SourceSpec
from feedloom.operators.constraints import Constraints, Integer, Varchar

# The default run timestamp is fixed so that reruns produce identical tables.
DEFAULT_RUN_TIME = dt.datetime(2024, 5, 1)

CODE_COLUMNS = ("cod_localidad", "id_provincia", "id_departamento")
_NAMES = ("categoria", "provincia", "localidad", "nombre")

# The CSV headers of the museum, cinema and library feeds, in load order.
FEEDS = (
    SourceSpec(
        "museos",
        required=(
            "Cod_Loc",
            "IdProvincia",
            "IdDepartamento",
            *_NAMES,
            "direccion",
            "CP",
            "cod_area",
            "telefono",
            "Mail",
            "Web",
        ),
        optional=("fuente", "observaciones"),
        renames={
            "Cod_Loc": "cod_localidad",
            "IdProvincia": "id_provincia",
            "IdDepartamento": "id_departamento",
            "direccion": "domicilio",
            "CP": "cp",
            "Mail": "mail",
            "Web": "web",
        },
    ),
    SourceSpec(
        "cines",
        required=(
            *CODE_COLUMNS,
            *_NAMES,
            "direccion",
            "cp",
            "web",
            "pantallas",
            "butacas",
            "espacio_incaa",
        ),
        optional=("fuente", "sector"),
        renames={"direccion": "domicilio"},
    ),
    SourceSpec(
        "bibliotecas",
        required=(
            *CODE_COLUMNS,
            *_NAMES,
            "domicilio",
            "cp",
            "cod_tel",
            "telefono",
            "mail",
            "web",
        ),
        optional=("fuente", "observaciones"),
        renames={"cod_tel": "cod_area"},
    ),
)
SOURCES = tuple(feed.name for feed in FEEDS)
CINEMA_SOURCE = "cines"

# The only spelling of the INCAA flag that is treated as true.
INCAA_YES = "Si"

VENUE_COLUMNS = (*CODE_COLUMNS, *_NAMES, "domicilio", "cp", "telefono", "mail", "web")
CAPACITY_COLUMNS = ("pantallas", "butacas")
CINEMA_COLUMNS = (*CAPACITY_COLUMNS, "espacio_incaa")
CONTACT_COLUMNS = ("telefono", "mail", "web")

# The common schema: the union of all feed columns, under their canonical names.
COMMON_COLUMNS = (
    *CODE_COLUMNS,
    *_NAMES,
    "domicilio",
    "cp",
    "cod_area",
    *CONTACT_COLUMNS,
    *CINEMA_COLUMNS,
    "fuente",
    "sector",
    "observaciones",
)

# Columns that look numeric but must be read as strings to preserve leading zeros.
TEXT_HEADERS = ("cod_area", "cod_tel", "telefono", "cp", "CP")

# Codes are hierarchical: a department appends three digits to its province's code, and a town to its department's.
CODE_BASE = 1000

TEXT_LIMIT = 200
_REQUIRED = ("categoria", "nombre")
_INTEGERS = (*CODE_COLUMNS, *CAPACITY_COLUMNS)

RULES = Constraints(
    {
        name: (
            Integer()
            if name in _INTEGERS
            else Varchar(TEXT_LIMIT, required=name in _REQUIRED)
        )
        for name in (*VENUE_COLUMNS, *CAPACITY_COLUMNS)
    }
)

VENUE_TABLE = "espacios_culturales"
CINEMA_TABLE = "cines"
INDICATOR_TABLE = "indicadores"

# The columns and Spark types of the three published tables.
SCHEMAS = {
    VENUE_TABLE: {
        "id": "bigint",
        **{name: "int" if name in _INTEGERS else "string" for name in VENUE_COLUMNS},
        "creado": "timestamp_ntz",
    },
    CINEMA_TABLE: {
        "provincia": "string",
        "cant_pantallas": "bigint",
        "cant_butacas": "bigint",
        "cant_espacios_incaa": "bigint",
    },
    INDICATOR_TABLE: {"descripcion": "string", "cant_registros": "bigint"},
}


def feed_spec(source: str) -> SourceSpec:
    """Return the spec for ``source``, raising ``LayoutError`` if the source is unknown."""
    if source not in SOURCES:
        raise LayoutError(
            f"unknown source {source!r}; the known ones are {', '.join(SOURCES)}"
        )
    return FEEDS[SOURCES.index(source)]
