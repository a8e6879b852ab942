"""Small edge-case input tables. All values are synthetic, and many are deliberately malformed.

Covers nulls, empty strings, quotes and line breaks, ties, constant groups, malformed markup,
timestamps in the daylight saving time gap, and a hot key holding a third of all rows.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from caretally.functions.periods import month_range
from caretally.schemas import INPUT_SCHEMAS
from tests.builders import make_arrow_table

PLACES = [
    ("São Teluvim", "360000", "CT", "Costa Áurea"),
    ("SÃO TELUVIM", "360000", "CT", "Costa Áurea"),
    ("Sa\N{COMBINING TILDE}o Teluvim", "3600001", "CT", "Serrania"),
    (' São "Brás"; d\'Aquém ', "310002", "CD", "Costa Áurea"),
    ("Nova\nPonte", "430001", "SQ", "Serrania"),
    ("Nova Ponte", "430002", "SQ", None),
    ("Nova Ponte", "240001", "BL", "Brejal"),
    ("Nova Ponte", None, None, "Brejal"),
    ("Nova Ponte", "", "", ""),
    ("são\r\N{CITYSCAPE}", "3", "", "Costa Áurea"),
    ("são\r\N{FULLWIDTH TILDE}", "990001", "CT", "Costa Áurea"),
    ("", " 36", "AB", "Altamar"),
]
SUBGROUPS = [
    "1101 Acolhimento de rotina",
    "1301 Exames de alta frequência",
    "2 a.b`c" * 9,
    "",
    "x",
]
PERIODS = [
    *month_range("2024-11", "2026-02"),
    "2024-01",
    "2023-12",
    "unknown",
    "",
    "a/b=c %",
    "07",
]
GEO = [("3", "", "Costa Áurea"), ("36", "CT", "Costa Áurea"), ("43", "SQ", "Serrania")]

QUANTITIES = [
    0,
    0,
    0,
    None,
    -3,
    1,
    1,
    2,
    5,
    5,
    100,
    150,
    200,
    1150,
    1250,
    999_999,
    4_000_000_000,
]
AMOUNTS = [
    "0",
    "0",
    None,
    "-3",
    "0.01",
    "0.05",
    "1.25",
    "19.99",
    "1005",
    "250000.5",
    "9999999999",
]

FILE_NAMES = [
    "rel_quantidade_Jan-2025.csv",
    "QTD_fev2025.htm",
    "qtd_Mar_2025.html",
    "qtd_2025_06.csv",
    "valor_Jan_2025.html",
    "cópia de VALOR 2502.csv",
    "valor_2025_13_2025_04.csv",
    "qtd_valor.csv",
    "valor_resumar2024_Dez-2025.csv",
    "valor_Jan-2025.CSV",
    "valor.txt",
    "resumo_Jan-2025.csv",
]
HEADINGS = [
    '"1101 Visits"',
    "1202 Tests",
    ' "1303 R&amp;D"\xa0',
    '""',
    '"TOTAL"',
    '"1101 Visits"',
]
LABELS = [
    '"....360000 São Teluvim"',
    '"360000 São Teluvim"',
    '"3600001\xa0 Vila  Alta "',
    "430001 Ponte",
    '"990001 Ponte"',
    '"3 Região"',
    '"..36 Estado"',
    '"43 Estado"',
    '"3600 Micro"',
    '"Total"',
    '"..total geral"',
    '"12345678 Long"',
    '". 36 Spaced"',
    '"Ignorado"',
    '"-"',
    '"..."',
    '""',
    '"360000"',
    '"360002 A;B"',
    '"Nota da Serra"',
    '"<b>430001&nbsp;Ponte</b>"',
]
CELLS = [
    "1",
    "7",
    "12",
    "0",
    "-",
    "-",
    "",
    "...",
    "..",
    "1.234,56",
    "-3,5",
    "+2",
    ",5",
    "5,",
    "1.5",
    "0,005",
    "0,0049996",
    "-0,9",
    '" 8 "',
    "abc",
    "nan",
    "1e3",
    "1,2,3",
    "1 234",
    "1" * 16,
    ",",
]
OTHER_LINES = [
    "",
    "\xa0",
    "a gap",
    '"Fonte: x";y',
    " Nota: z",
    "OBS;1",
    "\N{ZERO WIDTH NO-BREAK SPACE}Fonte",
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    responses = [_random_response(rng, i) for i in range(150)]
    return {
        "facts": [_random_fact(rng) for _ in range(3000)] + _edge_case_groups(),
        "half_rows": [_random_fact(rng) | _random_file_load(rng) for _ in range(3000)],
        "load_audit": [
            _random_file_load(rng) | {"rows_loaded": rng.choice([None, *range(70, 80)])}
            for _ in range(50)
        ]
        + [{"source_file": "never stored"}],
        "reports": [_random_report(rng, i) for i in range(250)],
        "responses": responses + rng.sample(responses, 30) + responses[:1] * 90,
        "populations": [_random_population(rng) for _ in range(60)],
        "geo": [dict(zip(("prefix", "state", "region"), row)) for row in GEO],
    }


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name in INPUT_SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []))
        if table.num_rows:
            table = table.take(Random(0).sample(range(table.num_rows), table.num_rows))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _random_timestamp(rng: Random) -> datetime:
    hours = rng.randrange(-8, 9) * 8
    seconds = rng.choice([0, 0, 0, 1, 59, 60])
    return datetime(2025, 3, 9, 2, 30) + timedelta(hours=hours, seconds=seconds)


def _random_fact(rng: Random) -> dict:
    is_hot_key = rng.random() < 1 / 3
    place = PLACES[0] if is_hot_key else rng.choice(PLACES)
    return {
        **dict(zip(("municipality", "municipality_code", "state", "region"), place)),
        "subgroup": SUBGROUPS[0] if is_hot_key else rng.choice(SUBGROUPS),
        "period": "2025-12" if is_hot_key else rng.choice(PERIODS),
        "quantity": rng.choice(QUANTITIES),
        "amount": rng.choice(AMOUNTS),
        "loaded_at": rng.choice([None, _random_timestamp(rng)]),
    }


def _edge_case_groups() -> list[dict]:
    sizes = {"one": 1, "two": 2, "three": 3, "many": 49}
    return [
        {"subgroup": name, "region": name, "quantity": 7, "amount": "0.1"}
        for name, size in sizes.items()
        for _ in range(size)
    ] + [
        {
            "subgroup": "blank",
            "region": "blank",
            "period": "x",
            "quantity": None,
            "amount": None,
        }
    ]


def _random_file_load(rng: Random) -> dict:
    return {
        "load_id": rng.randrange(10),
        "source_file": rng.choice("abcd"),
        "measure": rng.choice(["quantity", "amount"] * 5 + ["Amount"]),
        "loaded_at": _random_timestamp(rng),
    }


def _random_population(rng: Random) -> dict:
    return {
        "municipality_code": rng.choice([place[1] or "" for place in PLACES]),
        "estimate_year": rng.choice([2024, 2025, 2026]),
        "population": rng.choice([None, 0, -1, 800, 5000, 12_000_000_000]),
        "published_on": date(2025, 1, rng.randrange(1, 3)),
    }


def _random_report_lines(rng: Random) -> list[str]:
    n_columns = rng.randrange(1, 5)
    lines = [";".join(['"Município"', *rng.sample(HEADINGS, n_columns)])]
    for _ in range(rng.randrange(12)):
        cells = rng.choices(CELLS, k=n_columns + rng.choice([0, 0, 0, 0, -1, 1]))
        lines.append(";".join([rng.choice(LABELS), *cells]))
    for _ in range(rng.randrange(3)):
        lines.insert(rng.randrange(len(lines) + 1), rng.choice(OTHER_LINES))
    return ["Title " * rng.choice([0, 20, 20, 20]), *lines]


def _table(rng: Random, lines: list[str]) -> str:
    def render_cell(text: str) -> str:
        tag = rng.choice(["td"] * 12 + ["TD class=x", "th"])
        closing_tag = "" if rng.random() < 0.03 else f"</{tag[:2]}>"
        return f"<{tag}>{text}{rng.choice([''] * 9 + [';', '&amp;lt;', chr(10)])}{closing_tag}"

    rows = [
        f"<TR id=a>{''.join(map(render_cell, filter(None, line.split(';'))))}"
        + rng.choice(["</tr>"] * 15 + [""])
        for line in lines
    ]
    return f"<table\nborder=1><thead>{''.join(rows)}</TABLE><table><tr><td>2nd</td></tr></table>"


def _random_report(rng: Random, index: int) -> dict:
    lines = _random_report_lines(rng)
    text = rng.choice(["\n", "\r\n"]).join(lines)
    variants = [
        text,
        text + "\n",
        f"<html><PRE class=x>{text}</pre><pre>2nd</pre>",
        f"<pre>{text}</PRE>",
        f"<HTML>{_table(rng, lines)}",
        f"<html><pre>{text}",
        f"<html>a <> b < c\n{text}",
    ]
    malformed = [
        "",
        text[:99],
        "<html><p style='a;b'>Error&nbsp;</p>" * 5,
        _table(rng, lines),
    ]
    return {
        "source_file": f"feed_valor/{index} %20+é/{rng.choice(FILE_NAMES)}",
        "feed_id": rng.randrange(12),
        "saved_at": datetime(2024, 11, 1)
        + timedelta(days=rng.choice([0, 30, 45, 61, 90])),
        "content": rng.choice(malformed if rng.random() < 0.15 else variants),
    }


def _random_response(rng: Random, response_id: int) -> dict:
    page = "<html><pre>" + "\n".join(_random_report_lines(rng)) + "</pre>\x85\x00"
    page += rng.choice([""] * 8 + ["VEJA A", "EConvertError", "not a valid INTEGER"])
    page = page.ljust(rng.choice([4999, 5000, 5000, 6000, 6000]), "é")
    body = page.encode("latin-1", "replace")
    return {
        "response_id": response_id,
        "feed_id": rng.choice([-1, 1, 2]),
        "measure": rng.choice(["quantity", "amount"] * 5 + ["Amount"]),
        "period": rng.choice(
            ["2024-01", "2025-02", "2026-01"] * 3 + ["2026-02", "unknown"]
        ),
        "attempt": rng.randrange(1, 4),
        "fetched_at": _random_timestamp(rng),
        "http_status": rng.choice([200] * 10 + [None, 503]),
        "body": rng.choice([body] * 12 + [None, b"", b"x" * 5000]),
    }
