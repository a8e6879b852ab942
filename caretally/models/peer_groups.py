"""K-means clustering of municipalities into peer groups by procedure mix.

MLlib's k-means is seeded per partition and may return fewer clusters than requested. Peer groups
are published and compared month over month, so this implementation depends only on the data: it
initializes centroids from a hash-based sample and updates them with exact decimal sums.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.measures import or_zero
from caretally.operators.filters import filter_active
from caretally.operators.sampling import sample_rows
from caretally.operators.scaling import materialize
from caretally.schemas import QUANTITY

GROUP_CHARS = 2

Points = list[list[float]]

_SEED_CANDIDATES = 256
_MAX_STEPS = 500
_RESULT_SCHEMA = (
    "municipality_code string, total_quantity long, cluster int, distance double"
)


def build_procedure_profiles(facts: DataFrame) -> DataFrame:
    """Return each municipality's total quantity and ``profile`` of shares per procedure group."""
    by_group = (
        filter_active(facts, [QUANTITY], known=["municipality_code"])
        .groupBy(
            "municipality_code", F.substring("subgroup", 1, GROUP_CHARS).alias("group")
        )
        .agg(F.sum(QUANTITY).alias(QUANTITY))
    )
    pivoted = (
        materialize(by_group).groupBy("municipality_code").pivot("group").sum(QUANTITY)
    )
    group_cols = [f"group_{i}" for i in range(len(pivoted.columns) - 1)]
    total = sum(map(or_zero, group_cols), F.lit(0).cast("long"))
    return pivoted.toDF("municipality_code", *group_cols).select(
        "municipality_code",
        total.alias("total_quantity"),
        F.array([or_zero(group_col) / total for group_col in group_cols]).alias(
            "profile"
        ),
    )


def municipality_clusters(
    facts: DataFrame, k: int = 5, tolerance: float = 0.005
) -> DataFrame:
    """Return each municipality's ``cluster``, from 1 to ``k``, and ``distance`` to its centroid.

    Iteration stops once the fraction of municipalities changing cluster is at most ``tolerance``.
    """
    profiles = materialize(build_procedure_profiles(facts))
    centroids = _seeds(profiles, k)
    if not centroids:
        return facts.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    centroids, means = _refine_centroids(profiles, centroids, tolerance)
    distance = F.sqrt(F.element_at(_squared_distances(means), F.col("cluster")))
    return (
        profiles.withColumn("cluster", _nearest_centroid(centroids))
        .withColumn("distance", distance)
        .drop("profile")
    )


def _squared_distances(centroids: Points) -> Column:
    def squared_distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    # Encode the centroids as a single JSON literal to avoid one expression per coordinate.
    centroids_literal = F.from_json(
        F.lit(json.dumps(centroids)), "array<array<double>>"
    )
    return F.transform(centroids_literal, squared_distance_to)


def _nearest_centroid(centroids: Points) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _seeds(profiles: DataFrame, k: int) -> Points:
    """Greedily pick up to ``k`` seeds that minimize squared error on sampled distinct profiles."""
    distinct_profiles = profiles.select("profile").distinct()
    sample = sample_rows(
        distinct_profiles, max(k, _SEED_CANDIDATES), identity=["profile"]
    ).collect()
    points = np.array([row["profile"] for row in sample])
    sq_distances = np.array([((points - point) ** 2).sum(axis=1) for point in points])
    seed_idx, min_sq_distances = [], np.inf
    for _ in range(min(k, len(points))):
        errors = np.minimum(sq_distances, min_sq_distances).sum(axis=1)
        errors[seed_idx] = np.inf
        seed_idx.append(errors.argmin())
        min_sq_distances = np.minimum(min_sq_distances, sq_distances[seed_idx[-1]])
    return points[seed_idx].tolist()


def _refine_centroids(
    profiles: DataFrame, centroids: Points, tolerance: float
) -> tuple[Points, Points]:
    """Iterate to convergence. Return the centroids used for assignment and the cluster means."""
    previous = None
    for _ in range(_MAX_STEPS):
        means, reassigned_fraction = _update_centroids(
            profiles, centroids, previous or centroids
        )
        if None in means:
            previous = None
            centroids = _reseed_empty_cluster(
                profiles, centroids, empty=means.index(None)
            )
        elif previous and reassigned_fraction <= tolerance:
            return previous, centroids
        else:
            previous, centroids = centroids, means
    raise RuntimeError(f"The peer groups did not settle within {_MAX_STEPS} steps.")


def _update_centroids(
    profiles: DataFrame, centroids: Points, previous: Points
) -> tuple[list[list[float] | None], float]:
    """Return each cluster's mean (``None`` if empty) and the fraction of profiles reassigned."""
    shares = [
        F.col("profile")[i].cast("decimal(18,17)") for i in range(len(centroids[0]))
    ]
    cluster_stats = (
        profiles.withColumn("cluster", _nearest_centroid(centroids))
        .groupBy("cluster")
        .agg(
            F.array([F.avg(share).cast("double") for share in shares]).alias("mean"),
            F.count("*").alias("size"),
            F.count_if(F.col("cluster") != _nearest_centroid(previous)).alias("moved"),
        )
        .collect()
    )
    means = {row["cluster"]: row["mean"] for row in cluster_stats}
    reassigned_fraction = sum(row["moved"] for row in cluster_stats) / sum(
        row["size"] for row in cluster_stats
    )
    return [means.get(i + 1) for i in range(len(centroids))], reassigned_fraction


def _reseed_empty_cluster(profiles: DataFrame, centroids: Points, empty: int) -> Points:
    """Replace an empty cluster's centroid with the profile farthest from its nearest centroid."""
    farthest_profile = F.max(
        F.struct(F.array_min(_squared_distances(centroids)), "profile")
    )["profile"]
    return [
        *centroids[:empty],
        profiles.agg(farthest_profile).first()[0],
        *centroids[empty + 1 :],
    ]
