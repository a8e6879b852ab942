"""Reading, writing and payload deduplication for web archives (WARC).

Records follow ``warc_format.RECORD_SCHEMA``. To find duplicates, only their headers are shuffled by
payload digest. Each digest's original is found with partial aggregation, and the joins to it
support Spark's skew handling, so a single page can make up any fraction of a crawl.
"""

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from caretally.llm.batches import CHUNK_SIZE, split_batches, named
from caretally.llm.warc_format import (
    HTTP_RESPONSE_CONTENT_TYPE,
    RECORD_SCHEMA,
    format_record,
    parse_records,
)
from caretally.operators.scaling import broadcast_if_small, materialize
from caretally.sources import paths
from caretally.sources.report_files import repartition_files_by_size, list_files

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_BYTES = 500


def to_response_records(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Convert each page to a response record with its UTF-8 encoded HTML as the payload.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a null key stays
    null. Record ids are derived from the content, so duplicate rows produce identical records.
    Other columns are ignored.
    """
    payload = F.coalesce(named(html).cast("string"), F.lit("")).cast("binary")
    captures = pages.select(
        named(key).cast("long").alias("capture_id"),
        F.coalesce(named(url).cast("string"), F.lit("about:blank")).alias("url"),
        F.lit(date).alias("date"),
        F.sha2(payload, 256).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        payload.alias("payload"),
    )
    reference_cols = "refers_to", "refers_to_url", "refers_to_date"
    null_fields = dict.fromkeys(reference_cols, F.lit(None).cast("string"))
    fields = {
        "record_id": _record_id("capture_id", "url", "date", "payload_digest"),
        "record_type": F.lit("response"),
        "content_type": F.lit(HTTP_RESPONSE_CONTENT_TYPE),
        "http_head": F.format_string(_HTTP_HEADER_TEMPLATE, "payload_bytes").cast(
            "binary"
        ),
    }
    return captures.withColumns(fields | null_fields).select(*RECORD_SCHEMA.names)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the record headers, each joined to the ``original`` response for its payload digest.

    The original is the earliest response, with ties broken by smallest capture id (nulls last) and
    then smallest record id. It is a struct of ``date``, ``capture_id``, ``record_id``, ``url`` and
    ``payload_bytes``, or null for a revisit whose response is missing from the input.
    """
    headers = materialize(
        records.select(*(name for name in RECORD_SCHEMA.names if name != "payload"))
    )
    has_no_key = F.col("capture_id").isNull().alias("has_no_key")
    sort_key = F.struct(
        "date", has_no_key, "capture_id", "record_id", "url", "payload_bytes"
    )
    originals = materialize(
        headers.where(F.col("record_type") == "response")
        .groupBy("payload_digest")
        .agg(F.min(sort_key).dropFields("has_no_key").alias("original"))
    )
    return headers.join(originals, "payload_digest", "left")


def deduplicate(records: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Replace each duplicate response with a revisit that has a new id and refers to the original.

    Payloads under ``min_bytes`` are kept, since a revisit would save no space. Existing revisits
    are also pointed at the original, or left unchanged if there is none. The output has one row per
    input record, so empty input gives empty output, and identical rows are treated identically.
    """
    original = F.col("original")
    is_eligible = (F.col("record_type") == "revisit") | (
        F.col("payload_bytes") >= min_bytes
    )
    is_duplicate = is_eligible & (F.col("record_id") != original["record_id"])
    duplicates = materialize(resolve_revisits(records).where(is_duplicate))
    revisits = duplicates.withColumns(
        {
            "record_id": _record_id("record_id", original["record_id"]),
            "record_type": F.lit("revisit"),
            "refers_to": original["record_id"],
            "refers_to_url": original["url"],
            "refers_to_date": original["date"],
            "payload_bytes": F.lit(None).cast("long"),
            "payload": F.lit(None).cast("binary"),
        }
    )
    unchanged_df = records.join(
        broadcast_if_small(duplicates.select("record_id")), "record_id", "anti"
    )
    return unchanged_df.select(*RECORD_SCHEMA.names).union(
        revisits.select(*RECORD_SCHEMA.names)
    )


def write_archives(
    records: DataFrame, output_dir: str, compression_level: int = 1
) -> None:
    """Write one ``.warc.gz`` file per non-empty partition, compressing each record separately.

    Each file is written under a temporary name and then moved into place, so a retried task
    overwrites its own output. The write is complete once ``_index``, a Parquet table of file names
    and record counts, is committed. Raises ``ValueError`` if the directory already has archives.
    """
    spark = records.sparkSession
    if paths.glob(spark, output_dir, "*.warc.gz"):
        raise ValueError(f"The folder {output_dir!r} already holds archives.")
    paths.ensure_dir(spark, output_dir)
    root_uri = paths.to_arrow_uri(spark, output_dir)

    def write_partition(batches):
        rows = (
            record for chunk in split_batches(batches) for record in chunk.to_pylist()
        )
        if (first := next(rows, None)) is None:
            return
        file_system, base = FileSystem.from_uri(root_uri)
        name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
        temp_name = f".{uuid.uuid4().hex}"
        with file_system.open_output_stream(
            f"{base}/{temp_name}", buffer_size=CHUNK_SIZE
        ) as file:
            for n_records, record in enumerate(chain([first], rows), 1):
                file.write(
                    gzip.compress(format_record(record), compression_level, mtime=0)
                )
        file_system.move(f"{base}/{temp_name}", f"{base}/{name}")
        yield pa.record_batch({"file": [name], "n_records": [n_records]})

    index_df = records.select(*RECORD_SCHEMA.names).mapInArrow(
        write_partition, "file string, n_records long"
    )
    index_df.write.parquet(f"{output_dir}/_index")


def read_archives(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read the responses and revisits from all ``.warc`` and ``.warc.gz`` files under a directory.

    Each file is streamed by one task, so it can be larger than memory. If ``payloads`` is false,
    payload sizes and digests are computed but the payloads are omitted. A directory without
    archives gives an empty DataFrame. Names starting with '.' or '_' are not treated as hidden.
    """
    schema = (
        RECORD_SCHEMA
        if payloads
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )
    root_uri = paths.to_arrow_uri(spark, input_dir)

    def read_partition(batches):
        file_system, base = FileSystem.from_uri(root_uri)
        for name in chain.from_iterable(
            batch["source_file"].to_pylist() for batch in batches
        ):
            with file_system.open_input_stream(f"{base}/{name}") as file:
                yield from _to_record_batches(
                    parse_records(io.BufferedReader(file, CHUNK_SIZE)), schema
                )

    files = list_files(spark, input_dir).where(
        F.col("source_file").rlike(r"\.warc(\.gz)?\z")
    )
    return repartition_files_by_size(files).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += _HEADER_BYTES + record.get("payload_bytes", 0)
        if batch_bytes >= 4 * CHUNK_SIZE:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _record_id(*columns: Column | str) -> Column:
    """Derive a deterministic version 8 UUID from a hash of the columns."""
    digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")
