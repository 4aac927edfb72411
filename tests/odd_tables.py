"""Small input tables sampled from short lists of edge-case values to produce many ties, duplicates and gaps.

All venues, contacts and malformed files here are synthetic test data.
"""

import csv
import datetime as dt
import functools
import io
import random

from feedloom.register import FEEDS
from feedloom.streaming.arrivals import FILE_SCHEMA, SNAPSHOT_SCHEMA
from tests.support import make_arrow_table

MISSING_VALUES = [None, "", "NA", "N/A", "null", "#N/A N/A"]
UNPARSEABLE_VALUES = [
    "s/d",
    "2147483647.5",
    "1e3",
    "12.",
    ".5",
    "1 2",
    "١٢",
    "12\n",
    " ",
]

# Maps each column to (valid values, invalid values) for the venue table.
FIELDS = {
    "cod_localidad": (
        [
            "5003000",
            "05003000",
            "5003000.0",
            " +5003001 ",
            "9001000",
            "-1500",
            "7",
            None,
        ],
        UNPARSEABLE_VALUES,
    ),
    "id_provincia": (
        ["5", "05", "4.5", "-0.5", "9", "-2147483648.49", ""],
        UNPARSEABLE_VALUES,
    ),
    "id_departamento": (["5003", "9001", "NaN"], ["99999999999"]),
    "categoria": (
        ["Museos", "Museos (Sitio)", "Museos Sitio", "museos", "🎭", "\uff5e"],
        MISSING_VALUES,
    ),
    "provincia": (
        [
            "Neuquén",
            "Neuque\u0301n",
            "NEUQUEN",
            "O'Higgins",
            "Sur, (Islas)",
            "P".ljust(211),
            None,
            "NA",
        ],
        [],
    ),
    "localidad": (["Centro", "centro", "Norte", "None"], ["x" * 200 + "\t"]),
    "nombre": (
        [
            "Sala Uno",
            "SALA  UNO!",
            "Sala Una",
            "Sala Unos",
            'El "Dos", S.A.',
            "🎭" * 200,
            "ñ" * 200 + "  ",
            "na",
            "***",
        ],
        [*MISSING_VALUES, "y" * 201],
    ),
    "domicilio": (
        [
            "Av. Sol 1",
            "Calle 2\r\nfondo",
            "a\rb",
            "c:\\dir\\",
            '"',
            "s/d",
            "Ruta 3;km 4",
            None,
        ],
        [],
    ),
    "cp": (["0410", "B1900", "true", "1e5", "99999999999999999999", ""], []),
    "cod_area": (["011", "0221", "s/d", "NA"], []),
    "telefono": (["400-0001", "4000001", "4000002", "s/d", None], ["9" * 199]),
    "mail": (
        [
            "a@x.example",
            " A@X.example ",
            "Ñ@x.example",
            "ñ@x.example",
            "b@x",
            "a@x.example\n",
            "-",
            None,
        ],
        [],
    ),
    "web": (
        [
            "x.example",
            "HTTP://x.example/a\nb",
            " x.example ",
            "x..example",
            "x.example:80",
            "no",
            None,
        ],
        [],
    ),
    "pantallas": (["1", "2", "3.0", "0", "-1", None], ["dos"]),
    "butacas": (["100", "150", "0", "2000000000", "25", "249.5", "n/a"], ["cien"]),
    "espacio_incaa": (
        ["Si", "SI", "si", "Sí", "Si ", "No", "NO", "0", None, "nan"],
        [],
    ),
    "fuente": (["Censo", "censo", None, "NULL"], []),
    "sector": (["Privado", "Público", None, ""], []),
    "observaciones": ([None, "FALSE", "z" * 5000, "\ufeffnota"], []),
}
PORTALS = ["p1", "p2", "año 100%", "p[3]"]
DAYS = [
    dt.date(2023, 11, 30),
    dt.date(2024, 2, 1),
    dt.date(2024, 2, 29),
    dt.date(2024, 4, 1),
    dt.date(2024, 5, 1),
]
STORED_VALUES = {
    "cod_localidad": [5003000, 5003000, 5003001, -1500, None],
    "id_provincia": [5, 5, 5, 9, None],
    "id_departamento": [5003, 5003, 9001, None],
    "categoria": FIELDS["categoria"][0],
    "provincia": [
        "Neuquén",
        "Neuquén",
        "Neuque\u0301n",
        "NEUQUEN",
        "O'Higgins",
        "",
        "NA",
        None,
    ],
    "localidad": ["Centro", "Centro", "Centro", "CÃ©ntro", None],
    "nombre": [
        "Sala Uno",
        "SALA  UNO!",
        "Sala Úno",
        "Sala Una",
        "Sal Un",
        "İ",
        "a",
        "ab",
        "***",
        "",
    ],
    "domicilio": ["Av. Sol 1", "Calle 2", "Luna 3", "Mar 4", None],
    "cp": ["0410", None],
    "telefono": [
        "011-400-0001",
        "0114000001",
        "011-4000002",
        "1234567",
        "s/d-s/d",
        *[None] * 20,
    ],
    "mail": [*FIELDS["mail"][0], *[None] * 20],
    "web": FIELDS["web"][0],
}
VENUE_SCHEMA = ", ".join(
    f"{name} {'int' if index < 3 else 'string'}"
    for index, name in enumerate(STORED_VALUES)
)


def feed_schema(feed):
    return ", ".join(
        [
            "row_no bigint",
            *(f"{header.lower()} string" for header in feed.headers.values()),
        ]
    )


def _record(rng, feed, invalid_rate):
    value_pools = (FIELDS[name] for name in feed.headers)
    return [
        rng.choice(invalid if invalid and rng.random() < invalid_rate else valid)
        for valid, invalid in value_pools
    ]


def _random_feed(rng, feed):
    row_numbers = rng.sample(
        [*range(-20, 150), 65535, 65536, 2**40, 2**63 - 1, -(2**63)], 170
    )
    rows = [(row_no, *_record(rng, feed, 0.04)) for row_no in row_numbers]
    town = str(5003010 + FEEDS.index(feed))
    province = f"Solo {feed.name}"
    unique_town_row = (
        1000,
        town,
        None,
        None,
        None,
        province,
        *[None] * (len(feed.headers) - 5),
    )
    return make_arrow_table(feed_schema(feed), [*rows, unique_town_row])


def _random_venue(rng):
    return [rng.choice(values) for values in STORED_VALUES.values()]


def _random_snapshots(rng):
    rows = []
    for source in ["museos", "cines", "teatros/../x=1", ""]:
        venues = [
            [
                *_random_venue(rng),
                rng.choice([1, 2, None]),
                rng.choice([2_000_000_000, None]),
                "Si",
            ]
            for _ in range(12)
        ]
        for day in sorted(rng.sample(DAYS, 4)):
            for venue in venues:
                column_index = rng.choice([3, 6, 6, 7, 7, 11, 14, *[8] * 5])
                venue[column_index] = rng.choice(
                    [None, *[*STORED_VALUES.values(), [], [], ["No"]][column_index]]
                )
                for _ in range(rng.choice([0, 1, 1, 1, 2])):
                    landed_at = dt.datetime.combine(
                        rng.choice([day, day, rng.choice(DAYS)]), dt.time(3)
                    )
                    rows.append((source, day, landed_at, *venue))
    rows.append(("museos", dt.date(2024, 3, 1), dt.datetime(2024, 3, 1), *[None] * 15))
    rng.shuffle(rows)
    return make_arrow_table(
        SNAPSHOT_SCHEMA, [(row_id - 9, *row) for row_id, row in enumerate(rows)]
    )


def _random_body(rng, feed):
    header = [
        *feed.headers.values(),
        *rng.choice([[], [], ["telefono", "mail"], ["nombre", ""]]),
    ]
    records = [
        _record(rng, feed, 0.01) + ["extra"] * 2
        for _ in range(rng.choice([0, 1, 2, 4]))
    ]
    column_order = rng.choice(
        [
            range(len(header)),
            range(len(header)),
            rng.sample(range(len(header)), len(header)),
        ]
    )
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n", "\r", "\n\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer,
        delimiter=rng.choice(",,,,,,,,,;"),
        lineterminator=line_ending,
        quoting=quoting,
    )
    writer.writerows(
        [row[index] for index in column_order] for row in [header, *records]
    )
    body = buffer.getvalue().encode()
    malformed_bodies = [
        b"",
        b"\r\n",
        b"<html>Not found</html>",
        body[: rng.randrange(len(body))],
        body + b'1,"2"x\n' + body,
        body + b"," * 30 + b"\n" + body,
        body + b'1,2,3,Museos,Sur,Centro,Cor"ta\x00',
        body + b'""\n',
        body.replace(b"nombre", b"NOMBRE", 1),
        body.replace(b"localidad", b"pueblo"),
        body.decode().encode("latin-1", "replace"),
    ]
    return rng.choice(
        malformed_bodies
        if rng.random() < 0.35
        else [body, body.rstrip(), b"\xef\xbb\xbf" + body, b"\n" + body]
    )


def _random_landed_files(rng):
    files = dict.fromkeys(
        [
            "notes.txt",
            "p1/cines",
            "p1/teatros/2024-4/teatros-1-4-2024.csv",
            "p9/cines/.keep",
        ],
        b"",
    )
    for portal in PORTALS:
        for feed in FEEDS:
            valid_stems = [f"{day:%d-%m-%Y}" for day in DAYS] + [
                f"{day.day}-{day.month}-{day.year}" for day in DAYS
            ]
            invalid_stems = [
                "30-2-2024",
                "1-13-2024",
                "0-1-2024",
                "1-1-0000",
                "001-1-2024",
                "1-1-2024 (copia)",
            ]
            names = [
                f"{feed.name}-{stem}.csv" for stem in valid_stems * 2 + invalid_stems
            ] + ["_LISTO", "cines-1-1-2024.csv"]
            body = b""
            for name in rng.sample(names, rng.choice([2, 14, 14])):
                body = body if rng.random() < 0.3 else _random_body(rng, feed)
                files[
                    f"{portal}/{feed.name}/{rng.choice(['', 'mes/', 'a/b/c/'])}{name}"
                ] = body
    mtimes = [1.7e9, 1_700_000_000.5, 1_714_000_000.0000007, 1_714_000_000.9999996]
    return make_arrow_table(
        FILE_SCHEMA, [(path, rng.choice(mtimes), body) for path, body in files.items()]
    )


def _blocks(rng, files):
    blocks = []
    for file in files.to_pylist():
        offsets = sorted(rng.choices(range(len(file["body"]) + 1), k=rng.randrange(4)))
        chunks = (
            file["body"][start:end]
            for start, end in zip([0, *offsets], [*offsets, None])
        )
        blocks += [
            (index, file["file_path"], chunk) for index, chunk in enumerate(chunks)
        ]
    rows = [
        (3 * index, path, chunk)
        for index, (_, path, chunk) in enumerate(sorted(blocks))
    ]
    return make_arrow_table(
        "block_id bigint, file_path string, content binary", rng.sample(rows, len(rows))
    )
