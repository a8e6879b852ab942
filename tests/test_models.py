"""Test model holdout accuracy, absence of data leakage, and reproducibility."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from caretally.models import costs, forecast, peer_groups
from caretally.plans import models
from caretally.plans.window import REPORTING_WINDOW
from caretally.sources.inputs import read_table
from tests.comparing import assert_matches_sql, rows_of

HOLDOUT_PERIODS = ("2025-11", "2025-12", "2026-01")


def assert_valid_clusters(facts, clusters) -> None:
    active = facts.where("quantity > 0 AND municipality_code != ''").toPandas()
    sums = active.pivot_table(
        "quantity", "municipality_code", active.subgroup.str[:2], "sum", 0
    )
    points = sums.div(sums.sum(axis=1), axis=0)
    assignments = clusters.toPandas().set_index("municipality_code").sort_index()
    assert assignments.total_quantity.to_dict() == sums.sum(axis=1).to_dict()
    assert set(assignments.cluster) == set(
        range(1, min(5, len(points.drop_duplicates())) + 1)
    )

    centroids = points.groupby(assignments.cluster).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[range(len(assignments)), assignments.cluster - 1]
    assert assignments.distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-12
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.99
    assert (assigned_distances**2).sum() <= (
        (points - points.mean()) ** 2
    ).to_numpy().sum() / 2


def make_subgroup_mix_facts(make, *shares: int):
    return make.facts(
        *[
            {"municipality_code": str(code), "subgroup": group, "quantity": quantity}
            for code, share in enumerate(shares)
            for group, quantity in (("ab", share), ("AB", 100 - share))
        ]
    )


def test_clusters_are_converged_and_compact(spark, filled_dir):
    facts = read_table(spark, filled_dir, "facts")
    assert_valid_clusters(facts, models.municipality_clusters(spark, filled_dir))


@pytest.mark.parametrize("shares", [[50], [0, 0, 100], [50] * 40 + [1, 2, 3, 4]])
def test_cluster_count_matches_distinct_profile_count(make, shares):
    facts = make_subgroup_mix_facts(make, *shares)
    assert_valid_clusters(facts, peer_groups.municipality_clusters(facts))


def test_empty_cluster_is_reseeded(make, monkeypatch):
    monkeypatch.setattr(peer_groups, "_seeds", lambda profiles, k: [[0.5, 0.5]] * k)
    facts = make_subgroup_mix_facts(make, 0, 3, 20, 22, 50, 51, 70, 99, 100)
    assert_valid_clusters(facts, peer_groups.municipality_clusters(facts))


def test_clusters_do_not_depend_on_partitioning(facts):
    results = [
        rows_of(peer_groups.municipality_clusters(facts.repartition(n))) for n in (1, 7)
    ]
    assert results[0] == results[1]


@pytest.mark.parametrize("folder", ["small_dir", "data_dir"])
def test_forecast_outperforms_last_month_baseline(spark, request, folder):
    forecasts = models.demand_forecast(spark, request.getfixturevalue(folder))
    errors = forecast.evaluate_forecasts(forecasts).first()
    assert errors.forecast_error <= 0.9 * errors.baseline_error


def test_forecast_covers_all_series_with_enough_history(spark, filled_dir):
    forecasts = models.demand_forecast(spark, filled_dir)
    expected = f"""
    WITH demand AS (
        SELECT municipality_code, subgroup, period, sum(greatest(quantity, 0))::BIGINT AS actual
        FROM facts WHERE municipality_code <> '' AND period IN {REPORTING_WINDOW} GROUP BY ALL)
    FROM demand JOIN (
        SELECT municipality_code, subgroup, arg_max(actual, period) AS baseline
        FROM demand WHERE period <= '2025-10' GROUP BY ALL HAVING count(*) >= 6
    ) USING (municipality_code, subgroup) WHERE period > '2025-10'
    """
    assert_matches_sql(forecasts.drop("forecast"), expected, filled_dir)
    assert all(0 <= value < np.inf for (value,) in rows_of(forecasts, "forecast"))


def test_forecast_does_not_leak_future_data(facts):
    def collect_forecasts(df):
        rows = rows_of(forecast.demand_forecast(df, "2025-10").drop("actual"))
        return {row[:-1]: row[-1] for row in rows}

    assert collect_forecasts(
        facts.where("period <= '2025-10'").repartition(5)
    ) == collect_forecasts(facts)


def test_forecast_captures_seasonality_and_is_robust_to_spikes(make):
    demand = {
        period: 200 if period.endswith("-07") else 100
        for period in REPORTING_WINDOW[:18]
    }
    demand["2025-06"] = 90_000
    rows = [
        {"municipality_code": str(code), "period": period, "quantity": quantity}
        for code in range(100)
        for period, quantity in demand.items()
    ]
    forecasts = forecast.demand_forecast(make.facts(*rows), "2025-06", horizon=2)
    assert dict(rows_of(forecasts, "period", "forecast")) == pytest.approx(
        {"2025-07": 200, "2025-08": 100}, rel=0.05
    )


@pytest.mark.parametrize("folder", ["small_dir", "data_dir"])
def test_imputation_outperforms_flat_unit_cost_baseline(spark, request, folder):
    estimates = models.impute_missing_amounts(spark, request.getfixturevalue(folder))
    errors = costs.evaluate_estimates(estimates).first()
    assert errors.estimate_error <= 0.8 * errors.baseline_error


def test_imputation_covers_missing_and_holdout_rows(spark, filled_dir):
    estimates = models.impute_missing_amounts(spark, filled_dir)
    expected = f"""
    SELECT fact_id, if(amount IS NULL, 'missing', 'holdout') AS role, quantity, amount,
           quantity * unit_cost AS baseline
    FROM facts JOIN (
        SELECT subgroup, sum(amount)::DOUBLE / sum(quantity) AS unit_cost
        FROM facts WHERE quantity > 0 AND amount > 0 AND period NOT IN {HOLDOUT_PERIODS} GROUP BY ALL
    ) USING (subgroup)
    WHERE quantity > 0 AND (amount IS NULL OR (amount > 0 AND period IN {HOLDOUT_PERIODS}))
    """
    assert_matches_sql(estimates.drop("estimate"), expected, filled_dir)
    assert all(0 < value < np.inf for (value,) in rows_of(estimates, "estimate"))


def test_imputation_does_not_leak_holdout_amounts(facts):
    def collect_estimates(df):
        return dict(
            rows_of(
                costs.impute_missing_amounts(df, HOLDOUT_PERIODS), "fact_id", "estimate"
            )
        )

    inflated = F.col("amount") * F.when(
        F.col("period").isin(*HOLDOUT_PERIODS), 9
    ).otherwise(1)
    assert collect_estimates(facts.withColumn("amount", inflated)) == pytest.approx(
        collect_estimates(facts)
    )


def test_imputation_without_holdout_estimates_only_missing_amounts(make):
    facts = make.facts({"quantity": 2, "amount": 10}, {"quantity": 3, "amount": None})
    estimates = costs.impute_missing_amounts(facts)
    assert rows_of(estimates, "role", "estimate") == [("missing", pytest.approx(15))]
