"""Top-N rankings. Ties are broken by the grouping key, so results never depend on partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.measures import or_zero, total_quantity, sum_measures
from caretally.functions.numbers import percentage
from caretally.operators.filters import filter_active
from caretally.operators.scaling import materialize, top
from caretally.operators.summaries import compute_measure_stats
from caretally.schemas import MEASURES, QUANTITY

SHORT_NAME_CHARS = 40


def top_by_quantity(facts: DataFrame, by: Sequence[str], n: int) -> DataFrame:
    """Sum both measures per group and return the top ``n`` groups by quantity."""
    ranked = top(
        facts.groupBy(*by).agg(*sum_measures()), n, [F.desc("total_quantity"), *by]
    )
    return ranked.select("position", *by, "total_quantity", "total_amount")


def top_municipalities(facts: DataFrame, n: int = 20) -> DataFrame:
    """Rank municipalities by their positive quantities, each labelled as 'name (state)'."""
    ranked = top_by_quantity(
        filter_active(facts, [QUANTITY]), ["municipality", "state"], n
    )
    label = F.concat_ws("", "municipality", F.lit(" ("), "state", F.lit(")")).alias(
        "label"
    )
    return ranked.select("position", "municipality", "state", label, "total_quantity")


def top_states(facts: DataFrame, n: int = 10) -> DataFrame:
    """Rank states by net quantity, including reversals and unknown states."""
    return top_by_quantity(facts, ["state", "region"], n)


def top_subgroups(facts: DataFrame, n: int = 10) -> DataFrame:
    """Rank subgroups over rows with a positive quantity, adding truncated names for charts."""
    ranked = top_by_quantity(filter_active(facts, [QUANTITY]), ["subgroup"], n)
    short_name = F.substring("subgroup", 1, SHORT_NAME_CHARS).alias("short_name")
    return ranked.select(
        "position", "subgroup", short_name, "total_quantity", "total_amount"
    )


def top_state_stats(
    facts: DataFrame, measures: Sequence[str] = MEASURES, n: int = 10
) -> DataFrame:
    """Rank the known states for each measure, with count, mean and number of municipalities."""
    by = ["state", "region"]
    known_state_facts = filter_active(facts, known=["state"])
    stats = compute_measure_stats(
        known_state_facts, by, measures, count_municipalities=True
    )
    return top(stats, n, [F.desc("total"), *by], within=["measure"]).select(
        "measure", "position", *by, "n", "total", "mean", "n_municipalities"
    )


def top_subgroup_stats(
    facts: DataFrame, measures: Sequence[str] = MEASURES, n: int = 15
) -> DataFrame:
    """Rank the subgroups for each measure, with count and mean."""
    stats = compute_measure_stats(facts, ["subgroup"], measures)
    return top(stats, n, [F.desc("total"), "subgroup"], within=["measure"]).select(
        "measure", "position", "subgroup", "n", "total", "mean"
    )


def leading_subgroups_by_region(facts: DataFrame, n: int = 5) -> DataFrame:
    """Rank each region's subgroups, with their regional and overall shares of quantity."""

    def sum_over(*dimensions: str) -> Column:
        return F.sum("total_quantity").over(Window.partitionBy(*dimensions))

    shares = (
        filter_active(facts, [QUANTITY], known=["region"])
        .groupBy("region", "subgroup")
        .agg(total_quantity())
        .withColumn("overall", sum_over())
        .withColumn("overall_pct", percentage(sum_over("subgroup"), F.col("overall")))
        .withColumn(
            "region_pct", percentage(F.col("total_quantity"), sum_over("region"))
        )
    )
    return top(
        shares, n, [F.desc("total_quantity"), "subgroup"], within=["region"]
    ).select(
        "region", "position", "subgroup", "total_quantity", "region_pct", "overall_pct"
    )


def top_cross_section(
    facts: DataFrame, n_states: int = 10, n_subgroups: int = 10
) -> DataFrame:
    """Return net quantity by state and subgroup, limited to the top states and subgroups.

    Both rankings use only positive quantities. The rankings and totals share a single scan.
    """
    positive_sum = F.sum(F.when(F.col(QUANTITY) > 0, F.col(QUANTITY))).alias("positive")
    cells = materialize(
        facts.groupBy("state", "subgroup").agg(total_quantity(), positive_sum)
    )

    def get_top_groups(dimension: str, n: int, known: Sequence[str] = ()) -> DataFrame:
        grouped = filter_active(cells, ["positive"], known).groupBy(dimension)
        ranked = grouped.agg(F.sum("positive").alias("sum")).orderBy(
            F.desc("sum"), dimension
        )
        return F.broadcast(ranked.limit(n))

    return (
        cells.join(
            get_top_groups("state", n_states, known=["state"]), "state", "left_semi"
        )
        .join(get_top_groups("subgroup", n_subgroups), "subgroup", "left_semi")
        .select("state", "subgroup", "total_quantity")
    )


def cross_section_matrix(cells: DataFrame) -> DataFrame:
    """Reshape ``top_cross_section`` into one dense array of ``quantities`` per state."""
    subgroups = F.array_sort(F.collect_set("subgroup").over(Window.partitionBy()))
    by_subgroup = F.map_from_entries(
        F.collect_list(F.struct("subgroup", "total_quantity"))
    )
    quantities = F.transform(
        "subgroups", lambda name: or_zero(F.try_element_at("found", name))
    )
    return (
        cells.withColumn("subgroups", subgroups)
        .groupBy("state", "subgroups")
        .agg(by_subgroup.alias("found"))
        .select("state", "subgroups", quantities.alias("quantities"))
    )


def heat_map(facts: DataFrame) -> DataFrame:
    """Return the ``cross_section_matrix`` of the top states and subgroups."""
    return cross_section_matrix(top_cross_section(facts))


def pivot_cross_section(cells: DataFrame) -> DataFrame:
    """Pivot ``top_cross_section`` to one column per subgroup, collecting the names eagerly."""
    matrix = cross_section_matrix(cells)
    first_row = matrix.select("subgroups").first()
    names = first_row["subgroups"] if first_row else []
    return matrix.select(
        "state", *[F.get("quantities", i).alias(n) for i, n in enumerate(names)]
    )
