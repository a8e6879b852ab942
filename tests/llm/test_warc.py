"""Tests for lossless WARC round trips and third-party archives. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib

import duckdb
import pytest

from caretally.llm import queries, warc
from caretally.llm.warc_format import parse_records
from tests.comparing import sort_rows, rows_of
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns

PAGE = "é" * 50
# A payload that mimics a record boundary followed by another record's headers.
EMBEDDED_WARC_HEADERS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\x00" * 3
)


def responses(spark, rows, **kwargs):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return warc.to_response_records(with_conflicting_columns(pages), **kwargs)


def round_trip_records(records, output_dir):
    warc.write_archives(records, str(output_dir))
    return warc.read_archives(records.sparkSession, str(output_dir))


def make_raw_record(record_type: str, name: str, block: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:example:{name}>",
        *headers,
    ]
    lines += ["Content-Type: application/http;", " msgtype=response"]
    lines += [f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    rows = [
        (5, "http://a.example/5", PAGE),
        (3, "http://a.example/ü", PAGE),
        (None, "http://a.example/", PAGE),
        (6, None, PAGE[1:] + "e"),
        (7, "", PAGE[1:] + "e"),
        (8, "http://a.example/8", None),
        (9, "http://a.example/9", ""),
        *[
            (10, "http://a.example/10", EMBEDDED_WARC_HEADERS),
            (11, "http://a.example/11", EMBEDDED_WARC_HEADERS),
        ]
        * 2,
        (12, "http://a.example/12", LONG_TEXT),
    ]
    records = warc.deduplicate(responses(spark, rows))
    reloaded = round_trip_records(records, tmp_path / "a folder")
    assert rows_of(reloaded) == rows_of(records)

    resolved = warc.resolve_revisits(reloaded)
    revisits = resolved.filter(
        "record_type = 'revisit' AND refers_to = original.record_id"
    )
    assert resolved.count() == len(rows)
    assert rows_of(revisits, "capture_id", "original.capture_id", "refers_to_url") == [
        (None, 3, "http://a.example/ü"),
        (5, 3, "http://a.example/ü"),
        *[(11, 10, "http://a.example/10")] * 2,
    ]
    payloads = dict(
        rows_of(reloaded.dropna(subset="payload"), "payload_digest", "payload")
    )
    restored = [
        (n, payloads[key])
        for n, key in rows_of(reloaded, "capture_id", "payload_digest")
    ]
    assert restored == sort_rows((n, (html or "").encode()) for n, _, html in rows)


def test_each_record_is_a_gzip_member_with_valid_headers(spark, tmp_path):
    rows = [
        (1, "http://a.example/\r\nWARC-Type: x", PAGE),
        (2, "http://a.example/2", PAGE),
    ]
    warc.write_archives(
        warc.deduplicate(responses(spark, rows)).coalesce(1), str(tmp_path)
    )
    (path,) = tmp_path.glob("*.warc.gz")
    remaining, headers = path.read_bytes(), []
    while remaining:
        decoder = zlib.decompressobj(wbits=31)
        header, block = (
            decoder.decompress(remaining)
            .removesuffix(b"\r\n\r\n")
            .split(b"\r\n\r\n", 1)
        )
        version, *lines = header.decode().split("\r\n")
        headers.append(fields := dict(line.split(": ", 1) for line in lines))
        assert version == "WARC/1.1" and int(fields["Content-Length"]) == len(block)
        assert (
            fields["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
        remaining = decoder.unused_data
    response, revisit = headers
    assert (response["WARC-Type"], revisit["WARC-Type"]) == ("response", "revisit")
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Profile"].endswith("identical-payload-digest")
    assert rows_of(spark.read.parquet(f"{tmp_path}/_index/*.parquet")) == [
        (path.name, 2)
    ]


def test_deduplication_repoints_revisits_to_earlier_crawl(spark, tmp_path):
    later = responses(
        spark, [(1, "u", PAGE), (2, "u", PAGE)], date="2025-02-01T00:00:00Z"
    )
    earlier = responses(spark, [(9, "u", PAGE)], date="2025-01-01T00:00:00Z")
    warc.write_archives(warc.deduplicate(later), f"{tmp_path}/crawls/later")
    warc.write_archives(earlier, f"{tmp_path}/crawls/earlier")
    merged = warc.deduplicate(warc.read_archives(spark, f"{tmp_path}/crawls"))
    original_id = earlier.first().record_id
    assert rows_of(
        round_trip_records(merged, tmp_path / "both"), "capture_id", "refers_to"
    ) == [
        (1, original_id),
        (2, original_id),
        (9, None),
    ]


def test_resolves_revisits_in_third_party_archives(spark, tmp_path):
    def make_digest_header(payload: bytes) -> str:
        encoded = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return f"WARC-Payload-Digest: sha1:{encoded}"

    header = b"HTTP/1.0 200 OK\r\n\r\n"
    response = make_raw_record(
        "response", "a", header + b"\xff\xfe", make_digest_header(b"\xff\xfe")
    )
    revisits = make_raw_record("revisit", "b", header, make_digest_header(b"\xff\xfe"))
    revisits += make_raw_record("revisit", "c", b"", make_digest_header(b"elsewhere"))
    (tmp_path / "1.warc").write_bytes(
        make_raw_record("warcinfo", "i", b"x: y") + response
    )
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(revisits))
    records = warc.read_archives(spark, str(tmp_path))
    assert rows_of(
        warc.resolve_revisits(records), "record_id", "original.payload_bytes"
    ) == [
        ("<urn:example:a>", 2),
        ("<urn:example:b>", 2),
        ("<urn:example:c>", None),
    ]
    assert warc.deduplicate(records).count() == 3


@pytest.mark.parametrize("damage", [slice(None, -8), slice(None, 30), slice(3, None)])
def test_corrupt_archive_raises(damage):
    # Deliberately truncate a synthetic record.
    with pytest.raises(ValueError):
        list(
            parse_records(
                io.BytesIO(make_raw_record("response", "a", b"0123456789")[damage])
            )
        )


def test_empty_input_round_trips_and_directory_with_archives_is_rejected(
    spark, tmp_path
):
    empty_df = round_trip_records(
        warc.deduplicate(responses(spark, [])), tmp_path / "empty"
    )
    assert warc.resolve_revisits(empty_df).collect() == []
    (tmp_path / "old.warc.gz").touch()
    with pytest.raises(ValueError, match="already holds"):
        warc.write_archives(empty_df, str(tmp_path))


def test_archived_pages_match_reference_sql(spark, data_dir, tmp_path):
    pages = queries.read_corpus_table(spark, data_dir, "pages")
    skewed = pages.selectExpr(
        "page_id", "url", f"if(page_id % 3 = 1, '{PAGE}', html) AS html"
    )
    skewed.write.parquet(f"{tmp_path}/pages.parquet")
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
        expected = conn.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert rows_of(queries.archived_pages(spark, str(tmp_path))) == sort_rows(expected)


def test_reads_archives_from_paths_spark_treats_as_hidden(spark, tmp_path):
    for name in ("a/x.warc", "_b/x.warc", "a/.y.warc", "a/x.warc.txt"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            make_raw_record("response", name, b"HTTP/1.1 200 OK\r\n\r\nx")
        )
    assert warc.read_archives(spark, str(tmp_path)).count() == 3
