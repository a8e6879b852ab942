"""Test exact statistics against hand-calculated values, pandas and brute-force references."""

from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest

from caretally.operators import concentration, distributions, outliers, statistics
from caretally.operators.order_statistics import (
    ValueCounts,
    compute_exact_quantiles,
    unpivot_positive_values,
)
from caretally.sources.inputs import read_table
from tests.comparing import rows_of

VALUES = (None, -4, 0, 1, 2, 2, 3, 3, 4, 5, 8, 13, 100)


def test_summary_stats_for_known_values(make):
    stats = dict(
        rows_of(
            statistics.summary_table(make.quantities(*VALUES)), "statistic", "value"
        )
    )
    assert stats == pytest.approx(
        {
            "n": 10,
            "sum": 141,
            "mean": 14.1,
            "median": 3.5,
            "mode": 2,
            "min": 1,
            "max": 100,
        }
        | {
            "p10": 1.9,
            "q1": 2.25,
            "q2": 3.5,
            "q3": 7.25,
            "p90": 21.7,
            "iqr": 5,
            "range": 99,
        }
        | {"sd": 30.391702, "variance": 923.655556, "cv": 215.543986}
        | {"skewness": 3.083900, "kurtosis": 9.620587}
    )


def test_box_stats_and_outliers_for_known_values(make):
    facts = make.quantities(*VALUES)
    assert rows_of(distributions.box_stats(facts)) == [
        ("quantity", "North", 10, 2.25, 3.5, 7.25, 1, 13, 1)
    ]
    assert rows_of(outliers.extreme_outliers(facts), "value", "fence") == [(100, 22.25)]


def test_fences_outside_bigint_range_yield_no_outliers(make):
    box_stats = distributions.box_stats(make.quantities(1, 1, 2**63 - 1, 2**63 - 1))
    assert rows_of(box_stats, "whisker_low", "whisker_high", "n_outliers") == [
        (1, 2.0**63, 0)
    ]


def test_value_equal_to_fence_is_not_an_outlier(make):
    amounts = ["0.10", "0.10", "0.20", "0.30", "0.90"]
    assert outliers.extreme_outliers(
        make.facts(*[{"amount": a} for a in amounts])
    ).isEmpty()


@pytest.mark.parametrize(
    "measures", [("quantity", "amount"), ("amount", "quantity"), ("amount",)]
)
def test_value_counts_are_exact_at_all_magnitudes(make, measures):
    rng = Random(2)
    values = {
        rng.randrange(1, 10**digits) for digits in range(1, 19) for _ in range(20)
    }
    values |= {*range(2**50 - 20, 2**50 + 20), 10**18 - 1}
    rows = [{"quantity": n, "amount": str(Decimal(n).scaleb(-2))} for n in values]
    rows += [
        {"quantity": -(2**63), "amount": "-0.01"},
        {"quantity": None, "amount": None},
    ]
    counts = ValueCounts(make.facts(*rows), measures).counts
    assert sorted(counts.collect()) == sorted(
        (name, n, 1) for name in measures for n in values
    )


def test_profile_matches_pandas_for_small_and_constant_groups(make):
    rng = Random(1)
    groups = {
        f"mixed {n}": [rng.randrange(1, 10**6) for _ in range(n)] for n in range(1, 30)
    }
    groups |= {f"constant {n}": [7] * n for n in (1, 2, 3, 4, 49)}
    rows = [
        {"subgroup": name, "quantity": q}
        for name, values in groups.items()
        for q in values
    ]
    profile = statistics.compute_distribution_profile(
        make.facts(*rows).repartition(7), by=["subgroup"]
    )
    stats_by_subgroup = {row.subgroup: row for row in profile.collect()}
    for name, values in groups.items():
        series, row = pd.Series(values), stats_by_subgroup[name]
        expected = [
            series.std(),
            series.skew(),
            series.kurt(),
            *series.quantile([0.1, 0.5, 0.9]),
        ]
        actual = np.array(
            [row.sd, row.skewness, row.kurtosis, row.p10, row.median, row.p90], float
        )
        assert actual == pytest.approx(expected, nan_ok=True, rel=1e-9, abs=0)
        assert row.mode == int(series.mode()[0])


def test_quantiles_are_exact_beyond_double_precision(make):
    base = 2**62
    values = unpivot_positive_values(make.quantities(base + 1, base + 2, base + 4, 1))
    (row,) = compute_exact_quantiles(
        values, ["measure"], {"low": 0, "median": 50, "high": 100}
    ).collect()
    assert (row.low, row.median * 2, row.high) == (1, 2 * base + 3, base + 4)


def test_unknown_measure_raises_value_error(make):
    with pytest.raises(ValueError, match="Measures must be chosen"):
        statistics.compute_basic_stats(make.facts(), ["fact_id"])


def test_histogram_bins_include_lower_edge(make):
    facts = make.facts(*[{"amount": f"{7 * step / 100:.2f}"} for step in range(1, 52)])
    counts = rows_of(distributions.histogram(facts), "bin", "n")
    assert counts == [(bin_no, 2 if bin_no == 50 else 1) for bin_no in range(1, 51)]


def test_histogram_handles_constant_and_large_values(make):
    constant_histogram = distributions.histogram(make.quantities(4, 4, 4))
    assert rows_of(constant_histogram) == [("quantity", 1, 4, 4, 3, 4, 4)]
    large_value_histogram = distributions.histogram(
        make.quantities(1, 2**61, 2**61 + 1, 2**62 + 1)
    )
    assert rows_of(large_value_histogram.where("n > 0"), "bin") == [
        (1,),
        (25,),
        (26,),
        (50,),
    ]


def reference_trim_outliers(values: np.ndarray) -> tuple:
    inliers, passes = values, 0
    while True:
        q1, q3 = np.quantile(inliers, [0.25, 0.75])
        fence = q3 + 3 * (q3 - q1)
        if inliers.max() <= fence:
            return (
                passes,
                len(inliers),
                len(values) - len(inliers),
                fence,
                pytest.approx(inliers.mean()),
            )
        inliers = inliers[inliers <= fence]
        passes = passes + 1


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_iterative_outlier_trimming_matches_reference(spark, request, folder):
    facts = read_table(spark, request.getfixturevalue(folder), "facts")
    groups = facts.where("quantity > 0").toPandas().groupby("subgroup")
    expected = [
        (name, *reference_trim_outliers(group["quantity"].to_numpy()))
        for name, group in groups
    ]
    assert rows_of(outliers.peel_outliers(facts)) == expected


def test_gini_matches_pairwise_definition(make):
    volumes = np.array([1, 1, 1, 4, 4, 70, 70, 300, 5000, 5000, 5000, 90_000])
    rows = [
        {"municipality_code": str(i), "quantity": int(v)} for i, v in enumerate(volumes)
    ]
    (row,) = concentration.regional_concentration(make.facts(*rows)).collect()
    abs_diff_sum = np.abs(volumes[:, None] - volumes).sum()
    assert row.gini == pytest.approx(abs_diff_sum / (2 * len(volumes) * volumes.sum()))
    assert row.top_tenth_pct == pytest.approx(100 * 95_000 / volumes.sum())
