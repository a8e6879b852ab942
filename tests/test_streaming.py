"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import os
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from caretally.functions.measures import (
    count_and_sum_measures,
    total_amount,
    total_quantity,
)
from caretally.operators.ingest import HALF_ROW_COLUMNS, ingest_reports
from caretally.operators.merge import consolidate, with_backfill_candidates
from caretally.operators.responses import VERDICTS, with_verdicts
from caretally.operators.revisions import MEASURE_KEY, extract_reported_values
from caretally.sources.inputs import read_table, stream_input
from caretally.sources.store import Store
from caretally.sources.table import Table
from caretally.streaming import downloads, ingest, live_kpis, merging, upserts
from tests.comparing import sort_rows, rows_of

N_BATCHES = 3


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream a table in micro-batches, injecting one failure before a write and one after."""
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "target")
    input_dir.mkdir()
    original_write = Table._write

    def fail_before_write(*args, **kwargs):
        raise OSError("stopped on purpose")

    def fail_after_write(*args, **kwargs):
        original_write(*args, **kwargs)
        fail_before_write()

    def run(table_name: str, start_query, deliver_twice: bool = False) -> str:
        table = pq.read_table(Path(awkward_dir) / f"{table_name}.parquet")

        def write_input_batch(batch_no: int) -> None:
            batch = table.take(
                list(range(batch_no % N_BATCHES, table.num_rows, N_BATCHES))
            )
            path = input_dir / f"{batch_no}.parquet"
            pq.write_table(batch, path)
            # Backdate each file to a month before the previous one to simulate late arrival.
            mtime = path.stat().st_mtime - timedelta(days=30 * batch_no).total_seconds()
            os.utime(path, (mtime, mtime))

        def process_available_files() -> None:
            stream = stream_input(spark, str(input_dir), table_name, files_per_batch=1)
            start_query(stream, target).awaitTermination()

        write_input_batch(0)
        process_available_files()
        write_input_batch(1)
        for failing_write in (fail_before_write, fail_after_write):
            with monkeypatch.context() as patch:
                patch.setattr(Table, "_write", failing_write)
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    process_available_files()
        for batch_no in range(2, N_BATCHES + deliver_twice):
            write_input_batch(batch_no)
        process_available_files()
        return target

    return run


@pytest.fixture(params=[0, 10**6], ids=["rewriting months", "leaving changes pending"])
def either_way_to_upsert(request, monkeypatch):
    monkeypatch.setattr(upserts, "REWRITE_SHARE", request.param)


def collect_classified_responses(spark, input_dir):
    return (
        with_verdicts(read_table(spark, input_dir, "responses"))
        .drop("body")
        .distinct()
        .collect()
    )


def test_reports_load_exactly_once(spark, awkward_dir, deliver):
    geo = read_table(spark, awkward_dir, "geo")
    location = deliver(
        "reports",
        lambda reports, target: ingest.stream_report_ingest(
            reports, geo, Store(spark, target)
        ),
    )
    expected = ingest_reports(read_table(spark, awkward_dir, "reports"), geo)
    assert rows_of(Store(spark, location).facts.read(), *HALF_ROW_COLUMNS) == rows_of(
        expected
    )


@pytest.mark.usefixtures("either_way_to_upsert")
def test_streaming_merge_matches_batch_merge(spark, awkward_dir, deliver):
    location = deliver("half_rows", merging.stream_consolidate, deliver_twice=True)
    expected = consolidate(read_table(spark, awkward_dir, "half_rows"), ["half_id"])
    merged = merging.open_merged_table(spark, location).read()
    assert rows_of(merged, *merging.MERGED_COLUMNS) == rows_of(
        expected, *merging.MERGED_COLUMNS
    )


def test_month_partition_is_rewritten_only_for_large_upserts(spark, make, tmp_path):
    merged = merging.open_merged_table(spark, str(tmp_path))

    def upsert(n_keys: int, **values) -> int:
        updates = make.half_rows(
            *[{"subgroup": str(key), **values} for key in range(n_keys)]
        )
        merged.upsert(
            with_backfill_candidates(
                updates.select(*merging.MERGED_COLUMNS), ["half_id"]
            )
        )
        return len(merged.table.parts())

    assert upsert(3000, quantity=1) == 1
    assert upsert(2, amount=5) == 2
    assert rows_of(merged.read().agg(*count_and_sum_measures())) == [(3000, 3000, 10)]
    assert upsert(1000, amount=5) == 1
    assert rows_of(merged.table.read().agg(*count_and_sum_measures())) == [
        (3000, 3000, 5000)
    ]


@pytest.mark.usefixtures("either_way_to_upsert")
def test_totals_use_latest_value_per_measure_key(spark, awkward_dir, deliver):
    location = deliver("half_rows", merging.stream_revised_totals, deliver_twice=True)
    recency_window = Window.partitionBy(*MEASURE_KEY).orderBy(
        F.desc("loaded_at"), "half_id"
    )
    expected = (
        extract_reported_values(read_table(spark, awkward_dir, "half_rows"))
        .withColumn("rank", F.row_number().over(recency_window))
        .filter("rank = 1")
        .groupBy("state", "period")
        .agg(
            F.count("*"),
            total_quantity(F.expr("if(measure = 'quantity', value, 0)")),
            total_amount(F.expr("if(measure = 'amount', value, 0)")),
        )
    )
    assert rows_of(
        merging.open_revised_totals_table(spark, location).read()
    ) == rows_of(expected)


def test_stream_restart_fails_when_checkpoint_is_missing(spark, make, tmp_path, store):
    reports = stream_input(spark, str(tmp_path), "reports")
    store.facts.append(make.half_rows({}), label="batch7")
    with pytest.raises(FileNotFoundError, match="_progress is gone"):
        ingest.stream_report_ingest(reports, make.geo(), store)


def test_live_kpis_are_exact(spark, awkward_dir, deliver):
    location = deliver("facts", live_kpis.stream_live_kpis)
    distinct_counts = map(F.count_distinct, ["municipality", "state", "subgroup"])
    facts = read_table(spark, awkward_dir, "facts")
    expected = facts.groupBy("period").agg(*count_and_sum_measures(), *distinct_counts)
    assert rows_of(live_kpis.open_live_kpis_table(spark, location).read()) == rows_of(
        expected
    )


def test_each_response_is_counted_once_in_its_event_time_hour(
    spark, awkward_dir, deliver
):
    location = deliver("responses", downloads.stream_fetch_health, deliver_twice=True)
    responses_by_hour = {}
    for response in collect_classified_responses(spark, awkward_dir):
        responses_by_hour.setdefault(
            response.fetched_at.replace(minute=0, second=0), []
        ).append(response)
    expected = [
        (hour, len(rows), sum(row.attempt > 1 for row in rows))
        + tuple(sum(row.verdict == verdict for row in rows) for verdict in VERDICTS)
        for hour, rows in responses_by_hour.items()
    ]
    assert rows_of(
        downloads.open_fetch_health_table(spark, location).read()
    ) == sort_rows(expected)


def test_each_report_pair_within_24_hours_is_stored_once(spark, awkward_dir, deliver):
    location = deliver("responses", downloads.stream_report_pairs, deliver_twice=True)
    valid_responses = [
        row
        for row in collect_classified_responses(spark, awkward_dir)
        if row.verdict == "ok"
    ]
    expected = [
        (
            q.feed_id,
            q.period,
            q.response_id,
            a.response_id,
            max(q.fetched_at, a.fetched_at),
        )
        for q in valid_responses
        for a in valid_responses
        if (q.measure, a.measure) == ("quantity", "amount")
        and (q.feed_id, q.period) == (a.feed_id, a.period)
        and abs(q.fetched_at - a.fetched_at) <= timedelta(hours=24)
    ]
    assert len(expected) > 20
    assert rows_of(
        downloads.open_report_pairs_table(spark, location).read()
    ) == sort_rows(expected)


def test_pairs_for_skewed_day_are_distributed_across_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "64")
    valid_responses = spark.range(200).selectExpr(
        "id AS response_id",
        "1 AS feed_id",
        "'2025-01' AS period",
        "if(id < 100, 'quantity', 'amount') AS measure",
        "TIMESTAMP_NTZ '2025-02-01 12:00:00' AS fetched_at",
    )
    pairs = downloads.pair_downloads(valid_responses).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    actual = rows_of(pairs, "quantity_response_id", "amount_response_id", "task")
    assert [row[:2] for row in actual] == [
        (q, a) for q in range(100) for a in range(100, 200)
    ]
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 4
