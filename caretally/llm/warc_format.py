"""Serialization and parsing of WARC 1.1 records (ISO 28500) as ``RECORD_SCHEMA`` rows."""

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "capture_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "content_type": pa.string(),
        "refers_to": pa.string(),
        "refers_to_url": pa.string(),
        "refers_to_date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

# Columns that map directly to header fields. WARC-Capture-ID is an extension for the page key.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "capture_id": "WARC-Capture-ID",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Supported digest algorithms, keyed by hex digest length.
_ALGORITHMS_BY_HEX_LENGTH = {32: "md5", 40: "sha1", 64: "sha256", 128: "sha512"}
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def format_record(record: dict) -> bytes:
    """Serialize a record, recomputing its content length and block digest.

    Null fields are omitted. Control characters are percent-encoded, so a value cannot inject a line
    break into the header.
    """
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    fields = {field: record[column] for column, field in _HEADER_FIELDS.items()}
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    if digest := record["payload_digest"]:
        fields["WARC-Payload-Digest"] = (
            f"{_ALGORITHMS_BY_HEX_LENGTH[len(digest)]}:{digest}"
        )
    fields["WARC-Block-Digest"] = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields["Content-Length"] = len(block)
    lines = (
        f"{field}: {value}" for field, value in fields.items() if value is not None
    )
    header = "\r\n".join(
        _CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), line) for line in lines
    )
    return b"WARC/1.1\r\n%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records in an archive, skipping other record types.

    A response's digest is computed from its payload using the algorithm declared in its header,
    defaulting to SHA-256. Raises ``ValueError`` if the archive is truncated or misaligned.
    """
    while fields := _read_header(stream):
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(
                "The archive ends within a record, or a record has no length."
            )
        record = {
            column: fields.get(field.lower())
            for column, field in _HEADER_FIELDS.items()
        }
        if record["record_type"] not in ("response", "revisit"):
            continue
        record["capture_id"] = (
            int(record["capture_id"]) if record["capture_id"] else None
        )
        algorithm, declared_digest = _parse_digest(
            fields.get("warc-payload-digest", "")
        )
        if record["record_type"] == "revisit":
            yield record | {"payload_digest": declared_digest, "http_head": block}
            continue
        is_http = (record["content_type"] or "").startswith("application/http")
        header_end = (
            match.end()
            if is_http and (match := _BLANK_LINE_PATTERN.search(block))
            else 0
        )
        payload = block[header_end:]
        yield record | {
            "payload_digest": hashlib.new(algorithm, payload).hexdigest(),
            "payload_bytes": len(payload),
            "http_head": block[:header_end],
            "payload": payload,
        }


def _read_header(stream: BinaryIO) -> dict[str, str]:
    """Return the next record's header fields keyed by lowercase name, or an empty dict at EOF."""
    while (line := stream.readline()).isspace():
        pass
    if not line:
        return {}
    if not line.startswith(b"WARC/"):
        raise ValueError(
            f"A record must begin with its version, not with {line[:40]!r}."
        )
    fields = {"version": line.decode().strip()}
    name = "version"
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def _parse_digest(field: str) -> tuple[str, str | None]:
    """Parse a hex or Base32 digest field into its algorithm and hex digest."""
    label, _, value = field.lower().partition(":")
    algorithm = label.replace("-", "")
    if algorithm not in _ALGORITHMS_BY_HEX_LENGTH.values():
        return "sha256", None
    if _ALGORITHMS_BY_HEX_LENGTH.get(len(value := value.rstrip("="))) == algorithm:
        return algorithm, value
    return (
        algorithm,
        base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
    )
