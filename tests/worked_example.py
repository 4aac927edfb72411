"""Three small sample feeds and their hand-computed expected tables. All venues and contacts are fictional."""

import csv
import io

from tests.support import make_df

FEED_TEXTS = {
    "museos": '''\
Cod_Loc,IdProvincia,IdDepartamento,categoria,provincia,localidad,nombre,direccion,CP,cod_area,telefono,Mail,Web,extra
06441030,06,06441,Museos,Buenos Aires,La Plata,Museo Uno,"Calle 1, 100",B1900,0221,400-0001,uno@example.org,,x
14014010,14,14014,Museos,Córdoba,Córdoba,"Museo ""Dos""",Calle 2,0123,,4000002,N/A,s/d,x
,,,Museos (Sitio),,,Museo Tres,,,011,4000004,,,x
''',
    "cines": """\
cod_localidad,id_provincia,id_departamento,categoria,provincia,localidad,nombre,direccion,cp,web,\
pantallas,butacas,espacio_incaa,telefono
6441030,6,6441,Cines,Buenos Aires,La Plata,Cine A,Av. 1,B1900,,3,500,Si,4000005
6441030,6,6441,Cines,Buenos Aires,La Plata,Cine B,Av. 2,B1900,,2,250.0,SI,
14014010,14,14014,Cines,Córdoba,Córdoba,Cine C,Av. 4,5000,,4,800,No,
66028050,66,66028,Cines,Salta,Salta,Cine D,Av. 5,4400,,1,,,
,,,Cines,,,Cine E,,,,9,900,Si,
""",
    "bibliotecas": """\
cod_localidad,id_provincia,id_departamento,categoria,provincia,localidad,nombre,domicilio,cp,cod_tel,telefono,mail,web
66028050.0,66,66028,Bibliotecas,Salta,Salta,Biblioteca Y,Pasaje 2,4400,NA,4000011,,
66028050.0,66,66028,Bibliotecas,Salta,Salta,Biblioteca Y,Pasaje 2,4400,NA,4000011,,
""",
}

_LA_PLATA = (6441030, 6, 6441)
_CORDOBA = (14014010, 14, 14014)
_SALTA = (66028050, 66, 66028)
_NULL_CONTACTS = (None, None, None)
_CONTACTS = ("0221-400-0001", "uno@example.org", None)

VENUES = [
    (
        1,
        *_LA_PLATA,
        "Museos",
        "Buenos Aires",
        "La Plata",
        "Museo Uno",
        "Calle 1, 100",
        "B1900",
        *_CONTACTS,
    ),
    (
        2,
        *_CORDOBA,
        "Museos",
        "Córdoba",
        "Córdoba",
        'Museo "Dos"',
        "Calle 2",
        "0123",
        None,
        None,
        "s/d",
    ),
    (
        3,
        *_NULL_CONTACTS,
        "Museos (Sitio)",
        None,
        None,
        "Museo Tres",
        None,
        None,
        "011-4000004",
        None,
        None,
    ),
    (
        4,
        *_LA_PLATA,
        "Cines",
        "Buenos Aires",
        "La Plata",
        "Cine A",
        "Av. 1",
        "B1900",
        *_NULL_CONTACTS,
    ),
    (
        5,
        *_LA_PLATA,
        "Cines",
        "Buenos Aires",
        "La Plata",
        "Cine B",
        "Av. 2",
        "B1900",
        *_NULL_CONTACTS,
    ),
    (
        6,
        *_CORDOBA,
        "Cines",
        "Córdoba",
        "Córdoba",
        "Cine C",
        "Av. 4",
        "5000",
        *_NULL_CONTACTS,
    ),
    (7, *_SALTA, "Cines", "Salta", "Salta", "Cine D", "Av. 5", "4400", *_NULL_CONTACTS),
    (8, *_NULL_CONTACTS, "Cines", None, None, "Cine E", None, None, *_NULL_CONTACTS),
    (
        9,
        *_SALTA,
        "Bibliotecas",
        "Salta",
        "Salta",
        "Biblioteca Y",
        "Pasaje 2",
        "4400",
        *_NULL_CONTACTS,
    ),
    (
        10,
        *_SALTA,
        "Bibliotecas",
        "Salta",
        "Salta",
        "Biblioteca Y",
        "Pasaje 2",
        "4400",
        *_NULL_CONTACTS,
    ),
]
CINEMAS = [("Buenos Aires", 5, 750, 1), ("Córdoba", 4, 800, 0), ("Salta", 1, 0, None)]
INDICATORS = [
    ("Bibliotecas", 2),
    ("Bibliotecas, Salta", 2),
    ("Cines", 5),
    ("Cines, Buenos Aires", 2),
    ("Cines, Córdoba", 1),
    ("Cines, Salta", 1),
    ("Museos", 2),
    ("Museos Sitio", 1),
    ("Museos, Buenos Aires", 1),
    ("Museos, Córdoba", 1),
]


def build_feed_tables(spark, csv_by_source=FEED_TEXTS):
    """Parse each source's CSV text into a DataFrame with ``row_no`` and lowercase column names."""
    tables = {}
    for source, csv_text in csv_by_source.items():
        header, *records = csv.reader(io.StringIO(csv_text))
        schema = ", ".join(
            ["row_no bigint", *(f"{name.lower()} string" for name in header)]
        )
        tables[source] = make_df(
            spark,
            schema,
            [(row_no, *record) for row_no, record in enumerate(records, start=1)],
        )
    return tables
