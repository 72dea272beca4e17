"""Bounding boxes, area labels, distances and grid cells. Points are (longitude, latitude) pairs in degrees."""

from collections.abc import Mapping
from dataclasses import dataclass

from farelake.functions.numbers import round2
from farelake.functions.text import to_sql_literal

# Kilometres per degree at the city's latitude.
KM_PER_LONGITUDE = 84
KM_PER_LATITUDE = 111


@dataclass(frozen=True)
class BoundingBox:
    """A longitude/latitude rectangle with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def __post_init__(self) -> None:
        if not (
            -180 <= self.west <= self.east <= 180
            and -90 <= self.south <= self.north <= 90
        ):
            raise ValueError(f"not a box on the globe: {self}")

    def holds(self, longitude: str, latitude: str) -> str:
        """Return a containment predicate built from range filters that Spark can push down to a Parquet scan."""
        return (
            f"({longitude} >= {self.west}D AND {longitude} <= {self.east}D"
            f" AND {latitude} >= {self.south}D AND {latitude} <= {self.north}D)"
        )


SERVICE_AREA = BoundingBox(-74.3, -73.7, 40.5, 40.9)
BUSINESS_AREA = BoundingBox(-74.05, -73.75, 40.58, 40.90)

# Pickup boroughs for the fact table. The bounding boxes overlap, so the first match takes precedence.
BOROUGHS = {
    "Manhattan": BoundingBox(-74.02, -73.93, 40.70, 40.82),
    "Brooklyn": BoundingBox(-74.03, -73.92, 40.58, 40.70),
    "Bronx": BoundingBox(-73.93, -73.83, 40.79, 40.87),
    "Queens": BoundingBox(-73.97, -73.82, 40.65, 40.80),
    "Staten Island": BoundingBox(-74.26, -74.05, 40.51, 40.65),
}

# Zone bounding boxes for the location dimension, from south to north. Independent of the boroughs above.
MANHATTAN_ZONES = {
    "Manhattan South": BoundingBox(-74.0, -73.95, 40.7, 40.8),
    "Manhattan Midtown": BoundingBox(-74.0, -73.95, 40.8, 40.85),
    "Manhattan North": BoundingBox(-74.0, -73.95, 40.85, 40.9),
}

PICKUP = ("pickup_longitude", "pickup_latitude")
DROPOFF = ("dropoff_longitude", "dropoff_latitude")
PICKUP_IN_AREA = SERVICE_AREA.holds(*PICKUP)
DROPOFF_IN_AREA = SERVICE_AREA.holds(*DROPOFF)


def assign_borough(
    longitude: str, latitude: str, boxes: Mapping[str, BoundingBox] = BOROUGHS
) -> str:
    """Return the label of the first bounding box containing the point, or ``Unknown`` if none does."""
    return f"CASE {_bounding_box_when_clauses(longitude, latitude, boxes)} ELSE 'Unknown' END"


def assign_zone(
    longitude: str, latitude: str, boxes: Mapping[str, BoundingBox] = MANHATTAN_ZONES
) -> str:
    """Return the first matching box's label, falling back to Brooklyn (south of all boxes), Bronx (north) or Queens."""
    return f"""CASE {_bounding_box_when_clauses(longitude, latitude, boxes)}
        WHEN {latitude} < {min(box.south for box in boxes.values())}D THEN 'Brooklyn'
        WHEN {latitude} > {max(box.north for box in boxes.values())}D THEN 'Bronx'
        ELSE 'Queens'
    END"""


def trip_distance_km(
    start: tuple[str, str] = PICKUP, end: tuple[str, str] = DROPOFF
) -> str:
    """Compute the equirectangular distance at the start latitude, rounded to two decimal places."""
    dx = f"({start[0]} - {end[0]}) * cos(radians({start[1]}))"
    dy = f"{start[1]} - {end[1]}"
    return round2(f"{KM_PER_LATITUDE}D * sqrt(pow({dy}, 2) + pow({dx}, 2))")


def cell(prefix: str, point: tuple[str, str], cells_per_degree: int = 100) -> list[str]:
    """Return the point's grid cell indices as columns ``<prefix>_x`` and ``<prefix>_y``."""
    return [
        f"try_cast(floor({degrees} * {cells_per_degree}D) AS INT) AS {prefix}_{axis}"
        for axis, degrees in zip("xy", point)
    ]


def project_to_km(prefix: str, point: tuple[str, str]) -> list[str]:
    """Project the point to local planar coordinates in kilometres, as columns ``<prefix>_x`` and ``<prefix>_y``."""
    longitude, latitude = point
    return [
        f"{KM_PER_LONGITUDE}D * {longitude} AS {prefix}_x",
        f"{KM_PER_LATITUDE}D * {latitude} AS {prefix}_y",
    ]


def _bounding_box_when_clauses(
    longitude: str, latitude: str, boxes: Mapping[str, BoundingBox]
) -> str:
    return " ".join(
        f"WHEN {box.holds(longitude, latitude)} THEN {to_sql_literal(label)}"
        for label, box in boxes.items()
    )
