"""Models trained on the fact table, with the last three months held out for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from caretally.functions.periods import add_months
from caretally.models import costs, forecast, peer_groups
from caretally.plans.window import REPORTING_WINDOW, filter_reporting_window
from caretally.sources.inputs import read_table

HOLDOUT_MONTHS = 3
LAST_TRAINING_PERIOD = add_months(REPORTING_WINDOW[-1], -HOLDOUT_MONTHS)


def municipality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities into five peer groups by procedure mix."""
    return peer_groups.municipality_clusters(read_table(spark, data_dir, "facts"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts and actuals for the holdout months per municipality and subgroup."""
    facts = filter_reporting_window(read_table(spark, data_dir, "facts"))
    forecasts = forecast.demand_forecast(facts, LAST_TRAINING_PERIOD, HOLDOUT_MONTHS)
    return forecasts.dropna(subset="actual")


def impute_missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts and predict amounts in the holdout months for evaluation."""
    holdout_periods = REPORTING_WINDOW[-HOLDOUT_MONTHS:]
    return costs.impute_missing_amounts(
        read_table(spark, data_dir, "facts"), holdout_periods
    )
