"""Test that task count, not task size, grows with input. All reports and facts are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from caretally import session
from caretally.jobs import (
    curation,
    downloads,
    loading,
    maintenance,
    serving,
    syncing,
    withdrawal,
)
from caretally.jobs.ledger import append_audit_entries
from caretally.models.forecast import demand_forecast
from caretally.operators import crosstabs, dealing, ingest, kpis, merge, scaling
from caretally.operators.needs import compute_care_gaps
from caretally.operators.report_quality import reconcile_report_totals
from caretally.sources import csv_export, large_reports
from caretally.sources.inputs import read_table, stream_input
from caretally.sources.large_reports import scan_report_chunks
from caretally.streaming.ingest import stream_report_ingest
from tests.builders import NOON, make_report_page, make_report_text
from tests.comparing import rows_of

N_REPORTS, N_CELLS = 200, 400
SCAN_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SHUFFLE_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def reports(make, monkeypatch):
    """Reports for one month and measure, with enough text for about ten tasks."""
    monkeypatch.setattr(dealing, "TASK_TEXT_BYTES", 4_000)
    rows = [
        {
            "feed_id": n,
            "source_file": f"feed_{n}/qtd_Jan-2025.csv",
            "content": make_report_text(f"{220000 + n} Vila;1;2;3", '"Total";1;5;6'),
        }
        for n in range(N_REPORTS)
    ]
    return make.table("reports", rows)


@pytest.fixture
def half_rows(make, monkeypatch):
    """Single-measure rows for one month and region, enough for about ten tasks."""
    monkeypatch.setattr(dealing, "TASK_ROWS", N_CELLS // 10)
    monkeypatch.setitem(session.TASK_SIZE_SETTINGS, SHUFFLE_BYTES_KEY, 500)
    monkeypatch.setitem(session.TASK_SIZE_SETTINGS, SCAN_BYTES_KEY, 64_000)
    rows = [
        {"municipality_code": str(220000 + n), "source_file": f"{n}.csv", "quantity": n}
        for n in range(N_CELLS)
    ]
    return make.half_rows(*rows).repartition(10)


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the physical plan of every DataFrame written as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def long_file(spark, tmp_path, monkeypatch, setting):
    """A year of facts in one file. `quantity` raises if a task reads more than half the rows."""
    monkeypatch.setitem(session.TASK_SIZE_SETTINGS, SCAN_BYTES_KEY, 8_000)
    setting("spark.sql.files.openCostInBytes", "4m")
    facts = spark.range(0, 12_000, 1, 1).selectExpr(
        "string(220000 + id % 1000) AS municipality_code",
        "'1101 Visits' AS subgroup",
        "printf('2025-%02d', id DIV 1000 + 1) AS period",
        "id AS quantity",
    )
    path = str(tmp_path / "facts")
    facts.write.option("parquet.block.size", 4_000).parquet(path)
    within_limit = F.monotonically_increasing_id() % 2**33 < 6_000
    quantity = F.when(within_limit, F.col("quantity")).otherwise(
        F.raise_error("Too many rows.")
    )
    return spark.read.parquet(path).withColumn("quantity", quantity)


@pytest.fixture
def large_tasks(monkeypatch, setting):
    """Configure the session to scan each test table in one task unless a job overrides it."""
    monkeypatch.setitem(session.TASK_SIZE_SETTINGS, SCAN_BYTES_KEY, 8_000)
    setting("spark.sql.files.openCostInBytes", "4m")


def rewrite_as_single_file(df, path):
    df.coalesce(1).write.option("parquet.block.size", 4_000).parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def assert_balanced_partitions(df, partition_col, expected_count: int) -> None:
    sizes = Counter(row[0] for row in df.select(partition_col).collect()).values()
    assert sum(sizes) == expected_count and max(sizes) < expected_count / 4


def with_task_row_limit(df, max_rows: int, column: str):
    """Make `column` raise an error in any task that reads more than `max_rows` rows."""
    within_limit = F.monotonically_increasing_id() % 2**33 < max_rows
    value = F.when(within_limit, F.col(column)).otherwise(
        F.raise_error("Too many rows.")
    )
    return df.withColumn(column, value)


def test_total_reconciliation_limits_text_per_task(reports):
    mismatches = reconcile_report_totals(reports).filter("difference = 3")
    assert_balanced_partitions(mismatches, F.spark_partition_id(), N_REPORTS)


def test_full_refresh_partitions_month_by_text_size(make, reports, store):
    loading.full_refresh(reports, make.geo(), store)
    assert_balanced_partitions(store.facts.read(), F.input_file_name(), N_CELLS)


def test_size_estimation_does_not_open_report_files(spark, tmp_path):
    report = tmp_path / "qtd_Jan-2025.csv"
    report.write_text(make_report_text("220001 Vila;1"), "utf-8")
    chunks = scan_report_chunks(spark, str(tmp_path)).withColumn(
        "period", F.lit("2025-01")
    )
    report.unlink()
    assert dealing.estimate_slices_by_bytes(chunks) == {"2025-01": 1}


def test_load_and_consolidate_limits_rows_per_task(make, reports, store, monkeypatch):
    monkeypatch.setattr(dealing, "TASK_ROWS", N_CELLS // 10)
    loading.load_and_consolidate(reports, make.geo(), store)
    assert_balanced_partitions(store.facts.read(), F.input_file_name(), N_CELLS)


def test_merge_and_upsert_each_shuffle_stored_facts_once(make, store, written_plans):
    maintenance.reload_facts(
        make.facts({"amount": 2}, {"quantity": 3}), store, merge=True
    )
    revisions = make.half_rows(
        {"quantity": 7}, {"municipality_code": None, "quantity": 1}
    )
    maintenance.upsert_revisions(revisions, store)
    assert [plan.count(" Exchange ") for plan in written_plans] == [1, 2]
    stored_rows = rows_of(store.facts.read(), "municipality_code", "quantity", "amount")
    assert stored_rows == [(None, 1, 0), ("220001", 7, 2)]


@pytest.mark.parametrize(("own", "within"), [("1g", "4194304"), ("64KB", "64KB")])
def test_small_tasks_restores_config_after_last_overlapping_job(spark, own, within):
    spark = spark.newSession()
    spark.conf.set(SCAN_BYTES_KEY, own)
    original_conf = spark.conf.getAll
    first_context = session.small_tasks(spark)
    first_context.__enter__()
    with pytest.raises(KeyError), session.small_tasks(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(SCAN_BYTES_KEY) == within
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_download_ingest_limits_text_per_task(make, store, tmp_path, monkeypatch):
    monkeypatch.setattr(dealing, "TASK_TEXT_BYTES", 100_000)
    lines = [f"{220000 + n} Vila;1;2;3" for n in range(20)]
    log = make.responses(
        *[{"feed_id": n, "body": make_report_page(*lines)} for n in range(N_REPORTS)]
    )
    downloads.responses_to_facts(log, make.geo(), str(tmp_path / "saved"), store)
    assert_balanced_partitions(
        store.facts.read(), F.input_file_name(), len(lines) * N_CELLS
    )


def test_large_micro_batch_is_partitioned_by_text_size(
    spark, make, reports, store, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    reports.write.parquet(input_dir)
    query = stream_report_ingest(
        stream_input(spark, input_dir, "reports"), make.geo(), store
    )
    query.awaitTermination()
    assert_balanced_partitions(store.facts.read(), F.input_file_name(), N_CELLS)


def test_report_sync_limits_text_per_task(make, reports, store):
    syncing.sync_latest_reports(reports, make.geo(), store)
    assert_balanced_partitions(store.facts.read(), F.input_file_name(), N_CELLS)


def test_demand_forecast_reads_small_file_splits(long_file):
    forecasts = demand_forecast(long_file, "2025-11", horizon=1)
    expected = [(n, n + 1000) for n in range(10_000, 11_000)]
    assert rows_of(forecasts, "baseline", "actual") == expected


def test_rollback_rewrites_month_in_bounded_tasks(half_rows, store):
    store.create()
    store.keep_half_rows()
    maintenance.append_and_merge(half_rows, store)
    withdrawal.roll_back_loads(half_rows.filter("source_file = '7.csv'"), store)
    for table in (store.facts, store.half_rows):
        assert_balanced_partitions(table.read(), F.input_file_name(), N_CELLS - 1)


def test_served_summary_covers_all_partitions_of_merged_month(half_rows, store):
    maintenance.append_facts(half_rows, store)
    maintenance.merge_loaded_months(store)
    assert_balanced_partitions(store.facts.read(), F.input_file_name(), N_CELLS)
    result = serving.get_result(store, "state_period_summary")
    assert rows_of(result, "total_quantity") == [(sum(range(N_CELLS)),)]


def test_repartition_by_feed_month_colocates_both_measures(reports):
    amounts = reports.withColumn(
        "source_file", F.regexp_replace("source_file", "qtd", "valor")
    )
    tagged = ingest.tag_periods(reports.union(amounts))
    partitions = dealing.repartition_by_feed_month(tagged).select(
        "feed_id", F.spark_partition_id()
    )
    assert len(set(partitions.collect())) < 1.2 * N_REPORTS
    single_feed = dealing.repartition_by_feed_month(
        tagged.withColumn("feed_id", F.lit(1))
    )
    assert_balanced_partitions(single_feed, F.spark_partition_id(), 2 * N_REPORTS)


def test_merge_scales_beyond_session_shuffle_partitions(half_rows, store, setting):
    setting("spark.sql.shuffle.partitions", "2")
    maintenance.reload_facts(half_rows, store)
    assert maintenance.merge_facts(store) == N_CELLS
    assert_balanced_partitions(store.facts.read(), F.input_file_name(), N_CELLS)


def test_audited_load_partitions_month_and_preserves_per_file_counts(
    make, reports, store
):
    assert loading.audited_csv_load(reports, make.geo(), store) == 0
    assert_balanced_partitions(store.facts.read(), F.input_file_name(), N_CELLS)
    assert rows_of(store.audit.read(), "rows_loaded") == [(2,)] * N_REPORTS


@pytest.mark.parametrize(
    "min_hot_rows", [2, 10**6], ids=["a hot place", "no hot place"]
)
def test_crosstab_sorts_formatted_lines_instead_of_cells(
    make, monkeypatch, min_hot_rows
):
    def check_types_and_number(df, *args, **kwargs):
        assert {dtype for _, dtype in df.dtypes} == {"string"}
        return scaling.numbered(df, *args, **kwargs)

    monkeypatch.setattr(crosstabs, "numbered", check_types_and_number)
    monkeypatch.setattr(scaling, "MIN_HOT_ROWS", min_hot_rows)
    facts = make.facts(
        *[{"amount": 400}] * 3, {"municipality_code": None, "amount": "0.5"}
    )
    lines = crosstabs.build_crosstab_lines(facts).filter(
        "measure = 'amount' AND line_no > 1"
    )
    assert rows_of(lines, "line_no", "line") == [
        (2, '"Vila Alta";0,50;0,50'),
        (3, '"220001 Vila Alta";1.200,00;1.200,00'),
        (4, '"Total";1.200,50;1.200,50'),
    ]


def test_append_and_merge_uses_bounded_tasks(half_rows, store):
    maintenance.reload_facts(half_rows.filter("quantity < 10"), store)
    load_id = maintenance.append_and_merge(half_rows, store)
    (append_version,) = store.facts.versions(load_id, load_id)
    for df in (store.facts.read_parts(append_version.added), store.facts.read()):
        assert_balanced_partitions(df, F.input_file_name(), N_CELLS)


def test_resume_load_partitions_missing_reports_by_text_size(make, reports, store):
    loading.append_reports(reports.filter("feed_id < 10"), make.geo(), store)
    loading.resume_load(reports, make.geo(), store)
    assert_balanced_partitions(store.facts.read(), F.input_file_name(), N_CELLS)


def test_export_numbers_records_without_checkpointing_text(
    spark, make, tmp_path, monkeypatch
):
    df_class = type(spark.range(0))
    path = str(tmp_path / "export")
    original_checkpoint = df_class.checkpoint
    columns = []
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: columns.extend(df.columns) or original_checkpoint(df),
    )
    csv_export.export_csv(make.quantities(*range(30)), path)
    assert (
        csv_export.read_csv_records(spark, path).count() == 31 and "text" not in columns
    )


@pytest.mark.parametrize(
    "name", ["São " * 50, "Vila\n\nAlta\r"], ids=["long", "broken"]
)
def test_export_round_trips_records_spanning_byte_ranges(
    spark, make, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(large_reports, "RANGE_BYTES", 61)
    path = str(tmp_path / "export")
    csv_export.export_csv(
        make.quantities(*range(9), municipality=name), path, records_per_file=4
    )
    _, *records = rows_of(csv_export.read_csv_records(spark, path))
    fields = [
        (number, *text.replace('"', "").split(";")[:2]) for number, text in records
    ]
    assert fields == [(n, str(n), name) for n in range(1, 10)]


def test_care_gaps_aggregate_yearly_volumes_from_small_file_splits(make, long_file):
    estimate = {"estimate_year": 2025, "population": 10, "published_on": NOON.date()}
    populations = make.table(
        "populations", [{"municipality_code": "220000", **estimate}]
    )
    assert rows_of(
        compute_care_gaps(long_file, populations), "n_months", "observed"
    ) == [(12, 66_000)]


@pytest.mark.parametrize(("min_hot_rows", "n_shuffles"), [(10**6, 1), (2, 3)])
def test_curation_shuffles_only_hot_keys_twice(
    spark, make, tmp_path, monkeypatch, written_plans, min_hot_rows, n_shuffles
):
    monkeypatch.setattr(scaling, "MIN_HOT_ROWS", min_hot_rows)
    make.geo().write.parquet(str(tmp_path / "geo.parquet"))
    facts = make.facts(
        {}, {"quantity": 5}, {"quantity": 9}, {"municipality_code": "350001"}
    )
    curation.curate_facts(facts, read_table(spark, str(tmp_path), "geo"), str(tmp_path))
    assert written_plans[-1].count(" Exchange ") == n_shuffles
    clean_facts = curation.open_clean_table(spark, str(tmp_path)).read()
    assert rows_of(clean_facts, "fact_id", "quantity", "n_rows") == [
        (1, 5, 3),
        (4, 0, 1),
    ]


def test_page_comparison_reads_response_log_in_small_splits(
    make, store, tmp_path, large_tasks
):
    pages = [
        {"feed_id": n % 5, "body": make_report_page(f"220001 Vila;{n};0;{n}")}
        for n in range(800)
    ]
    log = with_task_row_limit(
        rewrite_as_single_file(make.responses(*pages), tmp_path / "log"),
        400,
        "http_status",
    )
    downloads.responses_to_facts(log, make.geo(), str(tmp_path / "saved"), store)
    latest = rows_of(store.facts.read().filter("quantity > 0"), "quantity")
    assert latest == [(n,) for n in range(795, 800)]


def test_saving_responses_scales_beyond_session_shuffle_partitions(
    spark, make, tmp_path, monkeypatch, setting
):
    setting("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(dealing, "TASK_PAGE_BYTES", 100_000)
    monkeypatch.setitem(session.TASK_SIZE_SETTINGS, SHUFFLE_BYTES_KEY, 500)
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    log = make.responses(
        *[{"feed_id": n, "body": make_report_page()} for n in range(N_REPORTS)]
    )
    original_conf = spark.conf.getAll
    result = downloads.save_accepted_responses(log, str(tmp_path))
    assert spark.conf.getAll == original_conf
    assert_balanced_partitions(result.accepted, F.input_file_name(), N_REPORTS)


def test_load_summary_reads_small_file_splits(long_file):
    name_cols = dict.fromkeys(
        ("source_file", "municipality"), F.col("municipality_code")
    )
    facts = long_file.withColumns(
        name_cols | {"state": F.lit("NA"), "amount": F.lit(0)}
    )
    grand_total = kpis.summarize_load_by_period(facts).filter("period = 'all'")
    assert rows_of(grand_total, "n_files", "total_quantity") == [
        (1000, sum(range(12_000)))
    ]


@pytest.mark.parametrize("few_names", [True, False])
def test_stream_skips_loaded_files_without_large_text_sort(
    spark,
    make,
    reports,
    store,
    tmp_path,
    monkeypatch,
    setting,
    written_plans,
    few_names,
):
    setting("spark.sql.shuffle.partitions", "2")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    if not few_names:
        monkeypatch.setattr(loading, "fits_broadcast", lambda _: False)
    loading.append_reports(reports.filter("feed_id < 10"), make.geo(), store)
    input_dir = str(tmp_path / "inbox")
    geo = F.broadcast(make.geo())
    reports.write.parquet(input_dir)
    stream_report_ingest(
        stream_input(spark, input_dir, "reports"), geo, store
    ).awaitTermination()
    assert_balanced_partitions(store.facts.read(), F.input_file_name(), N_CELLS)
    (plan,) = [
        plan for plan in written_plans if "LeftAnti" in plan and "content#" in plan
    ]
    n_tasks = re.findall(r"hashpartitioning\(source_file#\d+, (\d+)\)", plan)
    assert n_tasks == (
        [] if few_names else [str(dealing.estimate_parsing_tasks(reports))] * 2
    )


def test_rollback_reads_load_list_in_small_file_splits(make, store, long_file):
    store.create()
    store.keep_half_rows()
    initial_rows = make.half_rows(
        {"quantity": 3}, {"quantity": 5, "source_file": "b.csv"}
    )
    maintenance.append_and_merge(initial_rows, store)
    loads = long_file.selectExpr("quantity AS load_id", "'a.csv' AS source_file")
    withdrawal.roll_back_loads(loads, store)
    assert rows_of(store.facts.read(), "quantity") == [(5,)]


def test_null_safe_join_scales_beyond_session_shuffle_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", "2")
    left = spark.range(N_CELLS).selectExpr(
        "string(nullif(id, 0)) AS code", "'Vila' AS name"
    )
    right = left.filter("code IS NULL OR code = '7'").withColumn("is_kept", F.lit(True))
    joined = scaling.shuffle_join_null_safe(left, right, ["code", "name"], 10, "left")
    assert_balanced_partitions(joined, F.spark_partition_id(), N_CELLS)
    assert rows_of(joined.filter("is_kept"), "code") == [(None,), ("7",)]


def test_serving_stores_each_grain_in_separate_files(
    spark, half_rows, store, written_plans
):
    maintenance.append_facts(half_rows, store)
    result = serving.get_result(store, "period_totals")
    assert rows_of(result, "total_quantity") == [(sum(range(N_CELLS)),)]
    assert "Expand" not in written_plans[-1]
    by_file = spark.read.parquet(*result.inputFiles()).groupBy("_metadata.file_name")
    assert set(rows_of(by_file.agg(F.count_distinct("grain").alias("n")), "n")) == {
        (1,)
    }


def test_load_audit_reads_small_file_splits(
    make, store, tmp_path, monkeypatch, large_tasks
):
    def read_as_single_file(write, read=store.facts.read_write):
        return with_task_row_limit(
            rewrite_as_single_file(read(write), tmp_path / "rows"), 2_000, "quantity"
        )

    monkeypatch.setattr(store.facts, "read_write", read_as_single_file)
    text = make_report_text(*[f"{220000 + n} Vila;{n};2;3" for n in range(2_000)])
    loading.audited_csv_load(
        make.reports({"qtd_Jan-2025.csv": text}), make.geo(), store
    )
    assert rows_of(store.audit.read(), "rows_loaded") == [(4_000,)]


def test_skewed_municipality_is_merged_in_parallel_with_one_scan(
    make, store, monkeypatch, written_plans
):
    monkeypatch.setattr(scaling, "MIN_HOT_ROWS", 2)
    monkeypatch.setattr(dealing, "TASK_ROWS", N_CELLS // 5)
    cells = [{"subgroup": f"{1000 + n} Visits"} for n in range(N_CELLS)]
    maintenance.reload_facts(
        make.facts(*[cell | {"quantity": 3} for cell in cells]), store
    )
    maintenance.append_and_merge(
        make.half_rows(*[cell | {"amount": 7} for cell in cells]), store
    )
    assert (
        written_plans[-1].count("FileScan")
        == written_plans[-1].count(" Exchange ")
        == 1
    )
    assert_balanced_partitions(store.facts.read(), F.input_file_name(), N_CELLS)
    assert set(rows_of(store.facts.read(), "quantity", "amount")) == {(3, 7)}


def test_merge_pre_aggregates_oversized_keys(make, store, monkeypatch, written_plans):
    monkeypatch.setattr(scaling, "MIN_HOT_ROWS", 2)
    monkeypatch.setattr(merge, "MAX_KEY_ROWS", 10)
    small_key_rows = [{"subgroup": "1202 Tests", "quantity": n} for n in (0, -2, 8, 9)]
    oversized_key_rows = [{"quantity": n} for n in range(50)]
    maintenance.append_and_merge(
        make.half_rows(*small_key_rows, *oversized_key_rows), store
    )
    assert "partial_min" in written_plans[-1]
    merged = rows_of(store.facts.read(), "subgroup", "fact_id", "quantity")
    assert merged == [("1101 Visits", 5, 1), ("1202 Tests", 1, 8)]


def test_audit_of_selected_files_aggregates_before_shuffle(
    make, reports, store, setting, written_plans
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    loading.append_reports(reports, make.geo(), store)
    append_audit_entries(store.facts.read(), store, only=reports.filter("feed_id < 10"))
    assert rows_of(store.audit.read(), "rows_loaded") == [(2,)] * 10
    pre_shuffle_plan = (
        written_plans[-1].partition("line_no#")[0].rpartition("Exchange")[2]
    )
    assert "partial_count" in pre_shuffle_plan
