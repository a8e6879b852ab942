"""Fuzz-test the parser against a naive reference implementation using randomly generated files."""

import re
from random import Random

import pytest

from caretally.operators import framing
from caretally.operators.payloads import extract_payloads, flatten_html_tables
from tests.comparing import sort_rows, rows_of

FRAGMENTS = [
    "<html>",
    "<pre>",
    "<PRE x",
    "</pre>",
    "<preface>",
    "<table>",
    "<Table\n",
    "</TABLE>",
    "<tr>",
    "<tr/>",
    "</tr>",
    "<td>",
    "<td ",
    "</td>",
    "<th>",
    "</th>",
    "<thead>",
    "<",
    ">",
    "<>",
    "&amp;",
    "&lt;",
    "&nbsp;",
    "lt;",
    ";",
    ";",
    ";",
    "\n",
    "\n",
    "\n",
    "\r",
    '"',
    " ",
    "\xa0",
    "Município",
    "Fonte",
    "nota",
    '"Nota',
    '"Total',
    "a",
    "é",
    "1",
]


def extract_tag_contents(html: str, tag: str) -> list[str]:
    return re.findall(rf"<{tag}(?:[\s/][^>]*)?>(.*?)</{tag}>", html, re.A | re.I | re.S)


def clean_html(html: str) -> str:
    text = re.sub("<[^>]+>", "", html)
    for entity, character in {"&nbsp;": " ", "&amp;": "&", "&lt;": "<"}.items():
        text = text.replace(entity, character)
    return text


def extract_table_lines(html: str) -> list[str]:
    rows = [
        row
        for table in extract_tag_contents(html, "table")[:1]
        for row in extract_tag_contents(table, "tr")
    ]
    cells = [
        extract_tag_contents(row, "th") + extract_tag_contents(row, "td")
        for row in rows
    ]
    return [
        ";".join(clean_html(cell).strip().replace(";", ",") for cell in row)
        for row in cells
    ]


def reference_unwrap(content: str) -> list[tuple[str, str]]:
    candidates = [
        *[("plain", content)] * (not re.search("<html|<pre", content, re.I)),
        *[("pre", clean_html(block)) for block in extract_tag_contents(content, "pre")],
        *[
            ("table", "\n".join(extract_table_lines(content)))
            for _ in extract_tag_contents(content, "table")
        ],
        *[("page", clean_html(content))] * (";" in content and "Município" in content),
    ]
    return candidates[:1]


def lenient_numbers(lines: list[str]) -> list[int]:
    footer_indices = [
        n for n, line in enumerate(lines) if re.match("fonte|nota", line, re.I)
    ]
    return [
        n for n in range(min(footer_indices, default=len(lines))) if ";" in lines[n]
    ]


def strict_numbers(lines: list[str]) -> list[int]:
    valid_indices = [
        n
        for n, line in enumerate(lines)
        if ";" in line and not re.match('"(Fon|Not)', line)
    ]
    block = valid_indices[:1]
    while (
        block
        and block[-1] + 1 in valid_indices
        and not lines[block[-1] + 1].startswith('"Total')
    ):
        block.append(block[-1] + 1)
    return block


@pytest.fixture(scope="module")
def files() -> dict[str, str]:
    rng = Random(3)
    templates = [
        "{}",
        "{}",
        "<html><table><tr>{}</tr></table>",
        "<table><tr><td>{}</td></tr></table>",
    ]
    return {
        str(index): rng.choice(templates).format(
            "".join(rng.choices(FRAGMENTS, k=index % 60))
        )
        for index in range(6000)
    }


def test_table_flattening_matches_reference(make, files):
    expected = [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(extract_table_lines(content), start=1)
    ]
    assert rows_of(flatten_html_tables(make.reports(files))) == sort_rows(expected)


def test_payload_extraction_matches_reference(make, files):
    expected = [
        (name, *extracted)
        for name, content in files.items()
        for extracted in reference_unwrap(content)
    ]
    payloads = extract_payloads(make.reports(files), min_chars=0)
    assert {form for _, form, _ in expected} == {"plain", "pre", "table", "page"}
    assert rows_of(payloads, "source_file", "form", "payload") == sort_rows(expected)


@pytest.mark.parametrize(
    ("rules", "line_numbers"),
    [(framing.LENIENT, lenient_numbers), (framing.STRICT, strict_numbers)],
    ids=["lenient", "strict"],
)
def test_row_splitting_matches_reference(make, files, rules, line_numbers):
    expected = []
    for name, content in files.items():
        lines = [line.strip() for line in content.split("\n")]
        fields = [
            [field.strip('" \r\xa0') for field in line.split(";")] for line in lines
        ]
        indices = line_numbers(lines)
        expected += [
            (name, n + 1, fields[indices[0]], fields[n])
            for n in indices[1:]
            if fields[n][0]
        ]
    payloads = make.reports(files).withColumnRenamed("content", "payload")
    rows = framing.split_report_rows(payloads, rules)
    assert len(expected) > 1000
    assert rows_of(rows, "source_file", "line_no", "header", "cells") == sort_rows(
        expected
    )
