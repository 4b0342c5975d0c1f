"""Cluster vehicles by mean speed, speed variability and speeding frequency."""

from pyspark.sql import DataFrame

from roadpulse.functions.measures import alias_expressions
from roadpulse.functions.road import IS_MOVING, is_speeding
from roadpulse.operators.ordered import values_at_ranks
from roadpulse.storage.scratch import materialize

Centroids = dict[int, tuple[float, ...]]

_FEATURES = ("mean_spd", "sd_spd", "speeding_share")
_SCALED_FEATURES = tuple(f"scaled_{feature}" for feature in _FEATURES)

# A feature with a standard deviation below this is constant apart from floating-point noise.
_MIN_STDDEV = 1e-9

# K-means stops once at most this fraction of vehicles would be reassigned. Convergence is
# guaranteed because every iteration that reassigns a vehicle lowers the sum of squared distances.
_CONVERGENCE_TOLERANCE = 0.02


def compute_driving_features(reports: DataFrame, min_reports: int = 10) -> DataFrame:
    """Compute speed mean, stddev and speeding share for vehicles with enough moving reports."""
    return (
        reports.filter(IS_MOVING)
        .groupBy("vid")
        .agg(
            *alias_expressions(
                n="count(*)",
                mean_spd="avg(spd)",
                sd_spd="stddev_pop(spd)",
                speeding_share=f"count_if({is_speeding()}) / count(*)",
            )
        )
        .filter(f"n >= {min_reports}")
        .drop("n")
    )


def cluster_driving_styles(reports: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means on `compute_driving_features` scaled to unit variance, and add `cluster_no`.

    Clusters are initialized as equal-sized groups by mean speed, which Spark ML's k-means does not
    support. This makes the result independent of partitioning and never worse than ranking by speed
    alone. Each iteration is a single aggregation that returns one row per cluster.
    """
    features_df = materialize(compute_driving_features(reports), "traits")
    num_vehicles, *stddevs = features_df.selectExpr(
        "count(*)", *(f"stddev_pop({feature})" for feature in _FEATURES)
    ).first()
    if not num_vehicles:
        return features_df.selectExpr("*", "0 AS cluster_no")
    scaled_exprs = [
        f"{feature} * {1 / stddev if stddev > _MIN_STDDEV else 0}D AS {scaled_col}"
        for feature, scaled_col, stddev in zip(
            _FEATURES, _SCALED_FEATURES, stddevs, strict=True
        )
    ]
    points = features_df.selectExpr("*", *scaled_exprs)

    centroids, _ = _compute_centroids(
        _with_speed_group(points, num_vehicles, num_clusters), "speed_group"
    )
    assignment = "-1"
    while True:
        reseeded_centroids = _reseed_empty_cluster(points, centroids, num_clusters)
        new_assignment = f"{_nearest_centroid_sql(reseeded_centroids)}.cluster_no"
        new_centroids, num_reassigned = _compute_centroids(
            points, new_assignment, compared_with=assignment
        )
        if (
            reseeded_centroids == centroids
            and num_reassigned <= _CONVERGENCE_TOLERANCE * num_vehicles
        ):
            break
        centroids = new_centroids
        assignment = new_assignment
    return points.selectExpr(*features_df.columns, f"{assignment} AS cluster_no")


def _with_speed_group(
    points: DataFrame, num_vehicles: int, num_groups: int
) -> DataFrame:
    """Add `speed_group`: equal-sized buckets by mean speed, with any remainder in the first ones."""
    size, remainder = divmod(num_vehicles, num_groups)
    boundary_ranks = [
        group * size + min(group, remainder) for group in range(1, num_groups)
    ]
    boundaries = values_at_ranks(points, ["mean_spd", "vid"], boundary_ranks)
    exceeds_boundary = [
        f"int((mean_spd, vid) > ({spd!r}D AS mean_spd, {vid}L AS vid))"
        for spd, vid in boundaries
    ]
    return points.selectExpr("*", f"{' + '.join(exceeds_boundary) or 0} AS speed_group")


def _compute_centroids(
    points: DataFrame, assignment: str, compared_with: str = "-1"
) -> tuple[Centroids, int]:
    """Return non-empty cluster centroids and the count of points reassigned from `compared_with`."""
    clusters = (
        points.selectExpr(
            *_SCALED_FEATURES,
            f"{assignment} AS cluster_no",
            f"{compared_with} AS other",
        )
        .groupBy("cluster_no")
        .agg(
            *alias_expressions(
                moved="count_if(cluster_no <> other)",
                **{col: f"avg({col})" for col in _SCALED_FEATURES},
            )
        )
        .collect()
    )
    centroids = {
        row.cluster_no: tuple(row[col] for col in _SCALED_FEATURES) for row in clusters
    }
    return centroids, sum(row.moved for row in clusters)


def _reseed_empty_cluster(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed one empty cluster at the point farthest from its nearest centroid."""
    empty_clusters = set(range(num_clusters)) - set(centroids)
    if not empty_clusters:
        return centroids
    farthest_expr = f"max(struct({_nearest_centroid_sql(centroids)}.distance, {', '.join(_SCALED_FEATURES)}))"
    distance, *position = points.selectExpr(farthest_expr).first()[0]
    return (
        {**centroids, min(empty_clusters): tuple(position)}
        if distance > _MIN_STDDEV
        else centroids
    )


def _nearest_centroid_sql(centroids: Centroids) -> str:
    """Build SQL for a struct of the nearest centroid's squared `distance` and `cluster_no`."""
    candidates = []
    for cluster_no, centroid in sorted(centroids.items()):
        distance = " + ".join(
            f"pow({col} - {coord!r}D, 2)"
            for col, coord in zip(_SCALED_FEATURES, centroid, strict=True)
        )
        candidates.append(f"struct({distance} AS distance, {cluster_no} AS cluster_no)")
    return f"array_min(array({', '.join(candidates)}))"
