"""Ingest reports as they arrive, loading each file exactly once across all jobs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caretally.jobs.ledger import sync_ledger, get_loaded_files
from caretally.jobs.loading import append_reports
from caretally.session import new_scratch_dir
from caretally.sources.large_reports import scan_report_chunks
from caretally.sources.store import Store
from caretally.sources.table import retry_on_conflict
from caretally.streaming.runner import start


def stream_report_ingest(
    reports: DataFrame, geo: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append single-measure rows from a report stream to the fact table, and audit their files.

    Parsing is stateless, and a micro-batch does not read previously loaded facts.
    """
    store.create()
    sync_ledger(store)
    return start(reports, store.facts, partial(_append_reports, geo, store), interval)


def watch_folder(
    directory: str, geo: DataFrame, store: Store, interval: str, encoding: str = "utf-8"
) -> StreamingQuery:
    """Run ``load_new_files`` every ``interval``, such as '10 minutes', until the query is stopped.

    Spark's file source ignores names starting with '.' or '_', so the stream only triggers polling.
    """
    trigger_stream = store.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    return (
        trigger_stream.writeStream.foreachBatch(
            lambda *_: load_new_files(directory, geo, store, encoding)
        )
        .option("checkpointLocation", new_scratch_dir(store.spark, "ticks"))
        .trigger(processingTime=interval)
        .start()
    )


def load_new_files(
    directory: str, geo: DataFrame, store: Store, encoding: str = "utf-8"
) -> None:
    """Append the new report files under a directory, without opening those already loaded.

    Nothing is committed if there are no new rows, so idle polling never conflicts with other jobs.
    """
    store.create()
    _append_reports(
        geo,
        store,
        scan_report_chunks(
            store.spark, directory, encoding, skip=get_loaded_files(store)
        ),
    )


def _append_reports(
    geo: DataFrame, store: Store, reports: DataFrame, label: str = ""
) -> None:
    if reports.select("source_file").isEmpty():
        return
    retry_on_conflict(
        lambda: append_reports(reports, geo, store, only_new=True, label=label)
    )
    sync_ledger(store)
    for table in (store.facts, store.audit, store.half_rows):
        retry_on_conflict(table.compact)
