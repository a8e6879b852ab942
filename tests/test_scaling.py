"""Test query plan scalability: scan pruning, minimal shuffles and size-limited broadcasts."""

import re
from collections import Counter
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from caretally.jobs import ledger, loading, maintenance
from caretally.operators import browsing, filters, history, merge, rankings
from caretally.operators.ingest import ingest_reports
from caretally.operators.scaling import broadcast_if_small
from caretally.plans.catalog import discover_queries
from caretally.session import get_checkpoint_dir, new_scratch_dir
from caretally.sources.inputs import read_table
from caretally.sources.report_files import scan_reports
from tests.builders import NOON, make_report_text

ANALYSES = (
    "browsing",
    "distributions",
    "parsing",
    "rankings",
    "statistics",
    "summaries",
    "trends",
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored(spark, monkeypatch):
    """Record checkpointed DataFrames, since their lineage is truncated in the final plan."""
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return checkpointed_dfs


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in discover_queries().items()
        if query.__module__.endswith(ANALYSES)
    ],
)
def test_analyses_avoid_cross_joins_and_row_wise_python_udfs(
    spark, small_dir, plan_of, stored, name
):
    result = discover_queries()[name](spark, small_dir)
    for plan in map(plan_of, [*stored, result]):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )


@pytest.mark.parametrize(
    "name", ["statistics_report", "histogram", "box_stats", "peel_outliers"]
)
def test_exact_statistics_scan_facts_once(spark, small_dir, plan_of, stored, name):
    result = discover_queries()[name](spark, small_dir)
    result.collect()
    executed_plans = [
        plan_of(df).split("== Initial Plan ==")[0] for df in [*stored, result]
    ]
    assert "".join(executed_plans).count("FileScan parquet") == 1


def test_deep_pagination_avoids_shuffles_and_checkpoints(facts, plan_of, stored):
    plan = plan_of(browsing.get_page(facts, page=1_000))
    assert not stored and not re.search("(hash|range)partitioning", plan)
    assert int(re.search(r"TakeOrderedAndProject\(limit=(\d+)", plan)[1]) <= 1_050


def test_incremental_load_skips_loaded_files_and_reads_new_files_once(
    spark, make, store, tmp_path, plan_of
):
    for name in ("qtd_1.csv", "qtd_2.csv"):
        (tmp_path / name).write_text(make_report_text("220001 Vila;1"), "utf-8")
    reports = scan_reports(spark, str(tmp_path))
    assert (
        plan_of(loading.prepare_half_rows(reports, make.geo(), 1)).count(
            "ArrowEvalPython"
        )
        == 1
    )
    loading.resume_load(reports.filter("source_file = 'qtd_1.csv'"), make.geo(), store)
    new_reports = scan_reports(
        spark, str(tmp_path), skip=ledger.get_loaded_files(store)
    )
    (tmp_path / "qtd_1.csv").unlink()
    loading.load_and_consolidate(new_reports, make.geo(), store)
    assert store.audit.read().count() == 2


def test_parsing_avoids_shuffles_and_extracts_each_payload_once(
    spark, data_dir, plan_of
):
    reports = read_table(spark, data_dir, "reports")
    geo = read_table(spark, data_dir, "geo")
    plan = plan_of(ingest_reports(reports, geo))
    assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan
    assert plan.count("<(?:html|pre)") == plan.count("split(payload") == 1


def test_merge_uses_partial_aggregation_and_one_shuffle(facts, plan_of):
    plan = plan_of(merge.consolidate(facts, ["fact_id"]))
    assert (
        plan.count("Exchange") == 1 and "partial_min" in plan and "Window" not in plan
    )


def test_merge_by_month_has_one_shuffle_and_no_sort_aggregate(facts, plan_of):
    plan = plan_of(merge.consolidate_by_month(facts, ["fact_id"], {"2025-12": 3}))
    assert (
        plan.count("Exchange") == plan.count("Window [") == 1
        and "SortAggregate" not in plan
    )


@pytest.mark.parametrize(
    "operator",
    [lambda df: merge.backfill_measures(df, ["half_id"]), history.revision_history],
    ids=["backfill", "history"],
)
def test_single_hot_key_is_distributed_across_partitions(make, setting, operator):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    loads = [
        {"quantity": n, "loaded_at": NOON + timedelta(seconds=n)} for n in range(40_000)
    ]
    result = operator(make.half_rows(*loads)).withColumn("task", F.spark_partition_id())
    partition_sizes = Counter(row.task for row in result.collect()).values()
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 10_000


def test_ranking_prunes_columns_and_avoids_global_sort(facts, plan_of):
    plan = plan_of(rankings.top_municipalities(facts), "formatted")
    assert (
        "ReadSchema: struct<municipality:string,state:string,quantity:bigint>" in plan
    )
    assert "GreaterThan(quantity,0)" in plan and "TakeOrderedAndProject" in plan


def test_filters_use_partition_pruning_and_predicate_pushdown(make, store, plan_of):
    maintenance.append_facts(make.facts({}, {"period": "2025-02"}), store)
    filtered_df = filters.filter_equals(
        store.read_facts(), region="North", period="2025-02"
    )
    plan = plan_of(filtered_df, "formatted")
    assert re.search(r"PartitionFilters: \[.*2025-02", plan)
    assert "EqualTo(region,North)" in plan


@pytest.mark.parametrize(("max_bytes", "is_hinted"), [(10**6, True), (10**4, False)])
def test_broadcast_hint_is_applied_only_below_size_limit(
    spark, plan_of, max_bytes, is_hinted
):
    lookup_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 1000))
    joined_df = spark.range(10).join(broadcast_if_small(lookup_df, max_bytes), "id")
    assert ("strategy=broadcast" in plan_of(joined_df, "extended")) == is_hinted
    assert joined_df.count() == 10


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_dir(spark, "x")
    second = new_scratch_dir(spark, "x")
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
