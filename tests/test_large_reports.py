"""Test that chunked reads match whole-file reads on synthetic, intentionally malformed reports."""

from random import Random

import pytest
from pyspark.sql import functions as F

from caretally.jobs import loading
from caretally.operators.framing import LENIENT, STRICT
from caretally.operators.ingest import ingest_reports
from caretally.sources import large_reports
from caretally.sources.large_reports import read_lines, scan_report_chunks
from caretally.sources.report_files import list_reports, scan_reports
from tests.builders import make_report_text
from tests.comparing import rows_of

EDGE_CASE_LINES = [
    "",
    "\r",
    "no fields",
    "Fonte: x",
    '"Nota";1',
    '"Total";5',
    "a < b;1",
    "x" * 200,
    "</PRE>",
    "<b\n>220009 Torn</b>;4",
    "220008 A&amp;B;<i>7</i>",
    "<pre>",
]
WRAPPERS = [
    "{}",
    "{}\n",
    "<html>\n<title>a;b</title>\n<pre class=x>{}</pre>\n220007 After;1</html>",
    "<html></pre>" + "\n" * 70 + "<PRE\n>{}\n</pre><pre>220007 Second;1</pre>",
    "<html><pre>{}",
    "<html>{}</html>",
]
EDGE_CASE_ROWS = [
    "",
    "\n",
    "</tr>",
    "<tr></tr>",
    "<tr><td>no fields</td></tr>",
    "<tr><td>Fonte: x</td></tr>",
    "<tr><td>220009 Open</td><td>4</td>",
    "<tr torn</tr>",
    "</TABLE>",
    "<table>",
    " " * 200,
    "<TR id=1><td>220008 A&amp;B; C</td><td><i>7</i></td></TR>",
    "<tr><td>a\nb</td><td>1</td></tr>",
]
TABLE_WRAPPERS = [
    "<html><table>{}</table>",
    "<html></tr><TABLE\nid=x>{}</table><table>{}</table></html>",
    "<html><pre><table>{}</table>",
    "<html></pre><table>{}</table>",
    "<html><table>{}",
]


def make_table_row(*cells: object) -> str:
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


def generate_malformed_table(rng: Random) -> str:
    def generate_row(number: int) -> str:
        valid_row = make_table_row(f"2200{number} São", number, 2)
        return rng.choice(EDGE_CASE_ROWS) if rng.random() < 0.15 else valid_row

    rows = [
        *rng.choices(EDGE_CASE_ROWS, k=rng.randint(0, 2)),
        make_table_row("Município", "a", "b"),
    ]
    rows += [generate_row(number) for number in range(10, rng.randint(10, 30))]
    return rng.choice(TABLE_WRAPPERS).replace("{}", rng.choice(["", "\n"]).join(rows))


def generate_malformed_report(rng: Random) -> str:
    def generate_line(number: int) -> str:
        valid_line = f"2200{number} São;{number};2"
        return rng.choice(EDGE_CASE_LINES) if rng.random() < 0.15 else valid_line

    lines = [*rng.choices(EDGE_CASE_LINES, k=rng.randint(0, 2)), '"Município";"a";"b"']
    lines += [generate_line(number) for number in range(10, rng.randint(10, 40))]
    return rng.choice(WRAPPERS).format("\n".join(lines))


@pytest.fixture(autouse=True)
def short_ranges(monkeypatch):
    monkeypatch.setattr(large_reports, "RANGE_BYTES", 61)


@pytest.mark.parametrize("framing", [LENIENT, STRICT], ids=["lenient", "strict"])
def test_chunked_read_matches_whole_file_read(spark, make, tmp_path, framing):
    for seed in range(500):
        (tmp_path / f"qtd_{seed}.csv").write_bytes(
            generate_malformed_report(Random(seed)).encode()
        )
    for seed in range(200):
        (tmp_path / f"qtd_{seed}.html").write_bytes(
            generate_malformed_table(Random(seed)).encode()
        )
    chunks = scan_report_chunks(spark, str(tmp_path), framing=framing)
    expected = rows_of(
        ingest_reports(scan_reports(spark, str(tmp_path)), make.geo(), framing)
    )
    assert (
        len(expected) > 3_000
        and rows_of(ingest_reports(chunks, make.geo(), framing)) == expected
    )


def test_large_reports_are_loaded_in_bounded_chunks(spark, make, store, tmp_path):
    text = make_report_text(*(f"22{n:04} São;{n}" for n in range(300)))
    files = {
        "qtd.csv": text,
        "valor.html": f"<html><pre>{text}</pre>",
        "qtd_2.csv": "none\n" * 99,
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode("latin-1"))
    chunks = scan_report_chunks(spark, str(tmp_path), "latin-1")
    assert chunks.agg(F.max(F.length("content"))).first()[0] < 200
    result = loading.full_refresh(chunks, make.geo(), store)
    assert list(result.table_summary.values())[:4] == [600, 44_850, 44_850, 1]
    assert result.n_rejected == 1


def test_chunking_handles_all_formats_and_records_exceeding_range_size(
    spark, make, tmp_path
):
    rows = [
        ("Município", "a"),
        *((f"22{n:04} São" + "o" * (n % 2 * 150), n) for n in range(40)),
    ]
    text = "\n".join(f"{label};{value}" for label, value in rows)
    files = {
        "qtd_plain.csv": text,
        "qtd_bare.html": f"<html><body>\n{text}</body></html>",
        "qtd_one_line.html": f"<html><table>{''.join(make_table_row(*row) for row in rows)}</table>",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    chunks = scan_report_chunks(spark, str(tmp_path), framing=STRICT)
    assert chunks.agg(F.max(F.length("content"))).first()[0] < 250
    actual = rows_of(
        ingest_reports(chunks, make.geo(), STRICT), "source_file", "quantity"
    )
    assert actual == [(name, n) for name in sorted(files) for n in range(40)]


def test_line_numbers_are_consecutive_across_byte_ranges(spark, tmp_path):
    lines = ["é" * (n % 7) ** 3 for n in range(50)]
    (tmp_path / "a.csv").write_bytes("".join(f"{line}\n" for line in lines).encode())
    lines_df = read_lines(list_reports(spark, str(tmp_path)), str(tmp_path))
    assert rows_of(lines_df, "line_no", "line") == list(enumerate(lines, start=1))
