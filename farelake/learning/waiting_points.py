"""Waiting points close to the pickups, by k-means.

Most iterations run on a map of rides per cell, whose size does not grow with the rides. A few passes
over the exact pickups then finish the centres. Both sum whole numbers, so the same rides always give
the same points.
"""

from math import hypot

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    ceil,
    col,
    element_at,
    explode,
    expr,
    lit,
    sequence,
)

from farelake.functions.geo import (
    KM_PER_LATITUDE,
    KM_PER_LONGITUDE,
    PICKUP,
    cell,
    project_to_km,
)
from farelake.sources.scratch import materialize_and_observe

Point = tuple[float, float]

_GRID_CELLS_PER_DEGREE = 1000
# The map has a row per cell and this many more, and weighs this much in all, whatever the number of rides.
_MAP_ROWS, _MAP_WEIGHT = 30_000, 10**8
# A fixed number, so that the seeds do not depend on the cluster.
_GRID_PARTITIONS = 8
_GRID_TOLERANCE_KM = 0.03


def waiting_points(
    facts: DataFrame, count: int = 20, tolerance_km: float = 0.05
) -> DataFrame:
    """``count`` centres, numbered from west to east, with the rides nearest to each and their squared distances.

    Every centre has a ride and lies within ``tolerance_km`` of the mean of its rides. There are
    fewer centres only if there are fewer distinct pickup points.
    """
    points, rides = materialize_and_observe(
        facts.groupBy(*PICKUP).agg(F.count("*").alias("rides")), F.sum("rides")
    )
    centres = _fit_grid_centroids(points, rides, count) if rides else []
    while centres:
        assigned = _assign_clusters(points, centres)
        means = _compute_centroids(assigned)
        spare = _reseed_empty_clusters(assigned, count - len(means))
        if not spare and all(
            centre in means and _distance_km(centre, means[centre]) <= tolerance_km
            for centre in centres
        ):
            break
        centres = sorted({*means.values(), *spare})
    clusters = _assign_clusters(points, centres or [(0.0, 0.0)]).groupBy(
        "cluster_id", "longitude", "latitude"
    )
    return clusters.agg(
        F.sum("rides").alias("rides"), expr("sum(rides * squared_km) AS squared_km")
    )


def _distance_km(one: Point, other: Point) -> float:
    return hypot(
        KM_PER_LONGITUDE * (one[0] - other[0]), KM_PER_LATITUDE * (one[1] - other[1])
    )


def _assign_clusters(points: DataFrame, centres: list[Point]) -> DataFrame:
    """Each point with its nearest centre. Ties go to the earlier centre."""
    squares = ", ".join(
        f"pow(at_x - {KM_PER_LONGITUDE * longitude}D, 2) + pow(at_y - {KM_PER_LATITUDE * latitude}D, 2)"
        for longitude, latitude in centres
    )
    longitudes, latitudes = (lit(list(axis)) for axis in zip(*centres))
    return (
        points.selectExpr("*", *project_to_km("at", PICKUP))
        .selectExpr(*points.columns, f"array({squares}) AS squares")
        .withColumn("squared_km", array_min("squares"))
        .withColumn(
            "cluster_id", array_position("squares", col("squared_km")).cast("int")
        )
        .withColumn("longitude", element_at(longitudes, col("cluster_id")))
        .withColumn("latitude", element_at(latitudes, col("cluster_id")))
    )


def _compute_centroids(assigned: DataFrame) -> dict[Point, Point]:
    """The mean pickup of each centre that has rides. Offsets are summed in whole microdegrees."""
    means = [
        expr(
            f"{axis} + sum(rides * bigint((pickup_{axis} - {axis}) * 1e6)) / sum(rides) / 1e6"
        )
        for axis in ("longitude", "latitude")
    ]
    return {
        row[:2]: row[2:]
        for row in assigned.groupBy("longitude", "latitude").agg(*means).collect()
    }


def _reseed_empty_clusters(assigned: DataFrame, wanted: int) -> list[Point]:
    """New centres for those that are missing or have no ride."""
    if wanted <= 0:
        return []
    worst = assigned.filter("squared_km > 0").orderBy(
        expr("rides * squared_km").desc(), *PICKUP
    )
    return [tuple(point) for point in worst.select(*PICKUP).take(wanted)]


def _fit_grid_centroids(points: DataFrame, rides: int, count: int) -> list[Point]:
    cells = points.selectExpr(*cell("cell", PICKUP, _GRID_CELLS_PER_DEGREE), "rides")
    cells = cells.groupBy("cell_x", "cell_y").agg(F.sum("rides").alias("rides"))
    # KMeans draws its seeds partition by partition and without regard to weight. So the cells are put
    # in a fixed order, and each is split into rows in proportion to its share of the rides.
    share = col("rides") / rides
    copies = ceil(share * _MAP_ROWS)
    position = array(col("cell_x") * KM_PER_LONGITUDE, col("cell_y") * KM_PER_LATITUDE)
    examples = (
        cells.repartition(_GRID_PARTITIONS, "cell_x", "cell_y")
        .sortWithinPartitions("cell_x", "cell_y")
        .withColumn("copy", explode(sequence(lit(1), copies)))
        .select(
            array_to_vector(position).alias("features"),
            ceil(share * _MAP_WEIGHT / copies).alias("weight"),
        )
    )
    tolerance = _GRID_TOLERANCE_KM * _GRID_CELLS_PER_DEGREE
    model = KMeans(k=count, weightCol="weight", seed=1, tol=tolerance, maxIter=100).fit(
        examples
    )
    found = [
        (x / KM_PER_LONGITUDE, y / KM_PER_LATITUDE) for x, y in model.clusterCenters()
    ]
    return sorted(
        {
            tuple(float(index + 0.5) / _GRID_CELLS_PER_DEGREE for index in centre)
            for centre in found
        }
    )
