"""Test that sampled and approximate results stay within their error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from caretally.operators import distributions, kpis, statistics
from caretally.operators.sampling import sample_rows
from caretally.plans import browsing
from caretally.schemas import MEASURES
from caretally.sources.inputs import read_table
from tests.comparing import rows_of


def positive(pdf, measure: str) -> np.ndarray:
    values = pdf[measure].astype(float)
    return np.sort(values[values > 0])


@pytest.mark.parametrize("size", [0, 1, 7, 500, 10**6])
def test_sample_selects_lowest_hashes_regardless_of_partitioning(
    spark, awkward_dir, size
):
    facts = read_table(spark, awkward_dir, "facts").select("fact_id")
    by_hash = facts.orderBy(
        F.shiftrightunsigned(F.xxhash64(F.lit(42), "fact_id"), 1)
    ).collect()
    assert sample_rows(facts.repartition(5), size).collect() == by_hash[:size]


def test_different_seeds_produce_different_samples(facts):
    assert rows_of(sample_rows(facts, 20, seed=1)) != rows_of(
        sample_rows(facts, 20, seed=2)
    )


def test_sample_is_representative_subset_of_eligible_rows(spark, filled_dir):
    sample = browsing.sample_rows(spark, filled_dir)
    eligible = (
        read_table(spark, filled_dir, "facts")
        .where("quantity > 0")
        .select(sample.columns)
    )
    assert sample.exceptAll(eligible).isEmpty()
    sample_pdf = sample.toPandas()
    eligible_pdf = eligible.toPandas()
    assert len(sample_pdf) == min(10_000, len(eligible_pdf))
    for column in ("region", "period", "subgroup", "municipality_code"):
        shares = [
            pdf[column].value_counts(normalize=True)
            for pdf in (sample_pdf, eligible_pdf)
        ]
        assert shares[0].sub(shares[1], fill_value=0).abs().max() < 0.03


def test_sampled_histogram_approximates_full_histogram(spark, filled_dir):
    facts = read_table(spark, filled_dir, "facts")
    full_pdf = distributions.histogram(facts).toPandas()
    joined_pdf = distributions.sampled_histogram(facts).toPandas().merge(full_pdf)
    assert len(joined_pdf) == len(full_pdf) == 100
    for _, bins in joined_pdf.groupby("measure"):
        assert (
            set(bins.sample_size)
            == {bins.n_sampled.sum()}
            == {min(10_000, bins.n.sum())}
        )
        assert (bins.n_sampled <= bins.n).all()
        assert (
            bins.n_sampled / bins.sample_size - bins.n / bins.n.sum()
        ).abs().max() < 0.03


def test_sampled_quartiles_are_exact_when_all_rows_are_sampled(spark, awkward_dir):
    facts = read_table(spark, awkward_dir, "facts")
    sampled = distributions.sampled_box_stats(facts).drop("sample_size")
    assert rows_of(sampled) == rows_of(distributions.box_stats(facts), *sampled.columns)


def test_sampled_quartiles_are_within_rank_tolerance(facts):
    facts_pdf = facts.where("region != ''").toPandas()
    box_stats = distributions.sampled_box_stats(facts, size=20_000).collect()
    assert len(box_stats) == 10
    for stats in box_stats:
        values = positive(facts_pdf[facts_pdf.region == stats.region], stats.measure)
        share = len(values) / len(positive(facts_pdf, stats.measure))
        assert stats.sample_size == 20_000
        assert stats.n / stats.sample_size == pytest.approx(share, abs=0.015)
        for p, quartile in ((0.25, stats.q1), (0.5, stats.median), (0.75, stats.q3)):
            assert (values < quartile).mean() <= p + 3 / math.sqrt(stats.n)
            assert (values <= quartile).mean() >= p - 3 / math.sqrt(stats.n)


def test_approx_quantiles_are_within_rank_tolerance(spark, filled_dir):
    facts = read_table(spark, filled_dir, "facts")
    facts_pdf = facts.toPandas()
    groups = {"*": facts_pdf} | dict(list(facts_pdf.groupby("period")))
    values = {(m, p): positive(pdf, m) for p, pdf in groups.items() for m in MEASURES}
    estimates = statistics.approx_quantiles(facts.repartition(16)).collect()
    assert len(estimates) == 5 * sum(len(group) > 0 for group in values.values())
    for row in estimates:
        ordered, p = values[row.measure, row.period], row.percentile / 100
        low = math.floor((p - 0.001) * row.n)
        high = math.ceil((p + 0.001) * row.n) + 1
        assert row.n == len(ordered)
        assert row.level == ("all" if row.period == "*" else "period")
        assert ordered[max(low, 1) - 1] <= row.estimate <= ordered[min(high, row.n) - 1]


def test_rollup_has_exact_totals_and_approx_distinct_counts(spark, filled_dir):
    facts = read_table(spark, filled_dir, "facts")
    facts_pdf = facts.fillna({"state": "", "quantity": 0, "amount": 0}).toPandas()
    levels = {
        "state_period": facts_pdf,
        "state": facts_pdf.assign(period="*"),
        "period": facts_pdf.assign(state="*"),
        "all": facts_pdf.assign(state="*", period="*"),
    }
    expected = {
        (level, *key): (
            len(group),
            group.quantity.sum(),
            group.amount.sum(),
            pytest.approx(group.municipality.nunique(), rel=0.05, abs=2),
        )
        for level, pdf in levels.items()
        for key, group in pdf.groupby(["state", "period"])
    }
    assert {
        row[:3]: row[3:] for row in rows_of(kpis.approx_kpi_rollup(facts))
    } == expected


def test_rollup_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    facts = spark.range(400_000).select(
        (F.col("id") % 150_001).cast("string").alias("municipality"),
        (F.col("id") % 2).cast("string").alias("state"),
        F.lit("2025-01").alias("period"),
        *[F.lit(1).alias(measure) for measure in MEASURES],
    )
    estimates = [
        row.approx_municipalities for row in kpis.approx_kpi_rollup(facts).collect()
    ]
    assert estimates == pytest.approx([150_001] * 6, rel=0.05)
