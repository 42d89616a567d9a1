"""Fleet operating regimes: k-means over fault-free readings, scaled by the static baseline standard deviations."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from crankwatch.analysis.baselines import IS_NORMAL
from crankwatch.functions.numeric import double
from crankwatch.models.regression import LOAD_SENSOR
from crankwatch.operators.frames import aggregate, expand_per_sensor, create_local_df
from crankwatch.settings import DEFAULT_SPECS, SENSORS, Specs
from crankwatch.staging import stage

SPEED_BANDS = (92.5, 97.5)


def cluster_operating_regimes(
    readings: DataFrame,
    specs: Specs = DEFAULT_SPECS,
    speed_bands: Sequence[float] = SPEED_BANDS,
    tolerance: float = 0.015,
    max_iterations: int = 500,
) -> DataFrame:
    """Return each regime's reading count and centroid (in sensor units), in ascending order of speed.

    Lloyd's algorithm is initialized from the shaft speed bands delimited by ``speed_bands``, so the result is
    deterministic, never worse than those bands, and not attracted to glitches as random initialization would be.
    It converges when every centroid is within ``tolerance`` of its cluster mean. The result is empty if there are
    fewer distinct readings than clusters.
    """
    complete_df = readings.filter(IS_NORMAL).dropna(subset=list(SENSORS))
    points_df = stage(
        complete_df.selectExpr("reading_id", *SENSORS).distinct().drop("reading_id")
    )
    scales = np.array([specs[sensor].static_std for sensor in SENSORS])
    num_clusters = len(speed_bands) + 1
    schema = ", ".join(
        ["regime int", "readings bigint", *expand_per_sensor("<s> double")]
    )

    _, means = _compute_cluster_means(
        points_df,
        " + ".join(f"int({LOAD_SENSOR} >= {double(edge)})" for edge in speed_bands),
    )
    if (
        len(means) < num_clusters
        and len(points_df.distinct().take(num_clusters)) < num_clusters
    ):
        return create_local_df(readings.sparkSession, [], schema)

    for _ in range(max_iterations):
        while len(means) < num_clusters:
            means = np.vstack(
                [
                    means,
                    _find_farthest_point(
                        points_df, _squared_distances_expr(means, scales)
                    ),
                ]
            )
        centroids = means[
            np.argsort(means[:, SENSORS.index(LOAD_SENSOR)], kind="stable")
        ]
        distances_df = points_df.selectExpr(
            "*", f"{_squared_distances_expr(centroids, scales)} AS distances"
        )
        sizes, means = _compute_cluster_means(
            distances_df, "array_position(distances, array_min(distances))"
        )
        if (
            len(means) == num_clusters
            and np.linalg.norm((means - centroids) / scales, axis=1).max() <= tolerance
        ):
            rows = [
                (index + 1, sizes[index], *centroid)
                for index, centroid in enumerate(centroids.tolist())
            ]
            return create_local_df(readings.sparkSession, rows, schema)
    raise RuntimeError(
        f"the operating regimes had not settled after {max_iterations} steps"
    )


def _squared_distances_expr(centroids: np.ndarray, scales: np.ndarray) -> str:
    """Build a SQL array expression of a point's scaled squared distance to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow(({s} - {double(mean)}) / {double(scale)}, 2)"
            for s, mean, scale in zip(SENSORS, centroid, scales)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distance_exprs)})"


def _compute_cluster_means(
    points_df: DataFrame, regime_expr: str
) -> tuple[list[int], np.ndarray]:
    clusters = sorted(
        aggregate(
            points_df,
            [f"{regime_expr} AS regime"],
            "count(*)",
            *expand_per_sensor("avg(<s>)"),
        ).collect()
    )
    return [cluster[1] for cluster in clusters], np.array(
        [cluster[2:] for cluster in clusters]
    )


def _find_farthest_point(points_df: DataFrame, distances_expr: str) -> Sequence[float]:
    return points_df.selectExpr(f"max(struct(array_min({distances_expr}), *))").first()[
        0
    ][1:]
