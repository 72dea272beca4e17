"""Spatiotemporal ride matching to find pooling candidates and near-duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from farelake.functions.geo import DROPOFF, DROPOFF_IN_AREA, PICKUP, project_to_km
from farelake.functions.times import parse_epoch_seconds
from farelake.operators.components import connected_components
from farelake.operators.partners import find_matches
from farelake.operators.proximity import ProximityLimits, find_neighbours
from farelake.operators.skew import salted_join

POOLING_TOLERANCE = ProximityLimits(seconds=180, start_radius=0.2, end_radius=0.5)
DUPLICATE_TOLERANCE = ProximityLimits(
    seconds=2, start_radius=0.015, end_radius=0.015, block_cells=24
)


def pooling_matches(
    facts: DataFrame, reach: ProximityLimits = POOLING_TOLERANCE
) -> DataFrame:
    """Return each ride that could have been pooled, with its match count and the match nearest in time."""
    matches = find_matches(_project_rides(facts.filter(DROPOFF_IN_AREA)), reach)
    return matches.selectExpr(
        "id AS ride_id",
        "partners",
        "nearest AS best_partner_id",
        "int(gap) AS gap_seconds",
    )


def near_duplicate_groups(
    facts: DataFrame, reach: ProximityLimits = DUPLICATE_TOLERANCE
) -> DataFrame:
    """Group near-duplicate rides with equal fares into connected components, keyed by their smallest ``ride_id``."""
    # Cleaned fares are positive, so zero is a safe sentinel for a null fare.
    neighbours = find_neighbours(
        _project_rides(facts, "coalesce(fare_amount, 0D) AS fare"), reach, same=["fare"]
    )
    # Each cluster of neighbours is already connected, so one edge to it is equivalent to an edge to every member.
    members = connected_components(neighbours.select("id", "first")).toDF(
        "ride_id", "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return salted_join(members, group_sizes, ["group_id"]).select(
        "ride_id", "group_id", "group_size"
    )


def _project_rides(facts: DataFrame, *extra_exprs: str) -> DataFrame:
    pickup_second_expr = f"{parse_epoch_seconds('pickup_datetime')} AS second"
    return facts.selectExpr(
        "ride_id AS id",
        pickup_second_expr,
        *project_to_km("start", PICKUP),
        *project_to_km("end", DROPOFF),
        *extra_exprs,
    )
