"""Derive state and region from the first two digits of a municipality code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Brazil's official region and state codes.
REGIONS = {
    "1": "Norte",
    "2": "Nordeste",
    "3": "Sudeste",
    "4": "Sul",
    "5": "Centro-Oeste",
}
STATES = {
    "11": "RO",
    "12": "AC",
    "13": "AM",
    "14": "RR",
    "15": "PA",
    "16": "AP",
    "17": "TO",
    "21": "MA",
    "22": "PI",
    "23": "CE",
    "24": "RN",
    "25": "PB",
    "26": "PE",
    "27": "AL",
    "28": "SE",
    "29": "BA",
    "31": "MG",
    "32": "ES",
    "33": "RJ",
    "35": "SP",
    "41": "PR",
    "42": "SC",
    "43": "RS",
    "50": "MS",
    "51": "MT",
    "52": "GO",
    "53": "DF",
}


def default_geography(spark: SparkSession) -> DataFrame:
    """Return Brazil's ``(prefix, state, region)`` lookup, for loads that do not supply one."""
    state_by_prefix = dict.fromkeys(REGIONS, "") | STATES
    rows = [
        (prefix, state, REGIONS[prefix[0]]) for prefix, state in state_by_prefix.items()
    ]
    values = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    return spark.tvf.inline(values).toDF("prefix", "state", "region")


def enrich_geography(rows: DataFrame, geo: DataFrame) -> DataFrame:
    """Set ``state`` and ``region`` from ``municipality_code``, or to '' for an unknown prefix.

    Spark broadcasts the lookup after checking its size, so the rows are not shuffled.
    """
    lookup = geo.select("prefix", "state", "region").filter(F.col("prefix") != "")
    return (
        rows.drop("state", "region")
        .join(lookup, F.substring("municipality_code", 1, 2) == F.col("prefix"), "left")
        .drop("prefix")
        .fillna("", ["state", "region"])
    )


def find_geography_repairs(facts: DataFrame, geo: DataFrame) -> DataFrame:
    """Return the facts whose stored geography is missing or inconsistent with their code."""
    stored = facts.select(
        "fact_id",
        "municipality_code",
        F.col("state").alias("stored_state"),
        F.col("region").alias("stored_region"),
    )
    same_state = F.col("state").eqNullSafe(F.col("stored_state"))
    same_region = F.col("region").eqNullSafe(F.col("stored_region"))
    return (
        enrich_geography(stored, geo)
        .filter(~(same_state & same_region))
        .select(
            "fact_id",
            "municipality_code",
            "state",
            "region",
            "stored_state",
            "stored_region",
        )
    )
