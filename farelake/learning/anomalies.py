"""Histogram-based anomaly scores for rides, adapted from HBOS (Goldstein and Dengel, 2012)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, struct

from farelake.functions.geo import DROPOFF_IN_AREA
from farelake.operators.skew import Lookup


@dataclass(frozen=True)
class AnomalyFeature:
    """A binned feature, the context its histogram is conditioned on, and its weight in the score.

    Numeric features use log-scale bins, ``per_doubling`` per power of two. Categorical features leave it at 0.
    """

    name: str
    value: str
    context: str = "0"
    weight: float = 1.0
    per_doubling: int = 0

    def bin(self) -> str:
        bin_index = (
            _log_bin(self.value, self.per_doubling) if self.per_doubling else self.value
        )
        return f"named_struct('aspect', '{self.name}', 'context', bigint({self.context}), 'band', bigint({bin_index}))"


def _log_bin(value: str, bins_per_doubling: int) -> str:
    return f"floor(log2(0.25D + IF({value} > 1e6, 1e6, {value})) * {bins_per_doubling})"


def _grid_cell(prefix: str) -> str:
    return f"floor({prefix}_longitude * 25) * 10000 + floor({prefix}_latitude * 25)"


# Low-volume locations and hours are legitimate, so they are weighted below features prone to meter errors.
_ANOMALY_FEATURES = (
    AnomalyFeature("pickup_place", _grid_cell("pickup"), weight=0.4),
    AnomalyFeature(
        "dropoff_place",
        f"IF({DROPOFF_IN_AREA}, {_grid_cell('dropoff')}, 0)",
        weight=0.4,
    ),
    AnomalyFeature(
        "time",
        "pickup_hour",
        "hash(borough_approximation, pickup_day_of_week IN (0, 6))",
        weight=0.5,
    ),
    AnomalyFeature(
        "distance", "trip_distance_km", _grid_cell("pickup"), per_doubling=1
    ),
    AnomalyFeature("passengers", "passenger_count", per_doubling=4),
    AnomalyFeature(
        "fare",
        "fare_amount",
        _log_bin("trip_distance_km", 3),
        weight=1.5,
        per_doubling=3,
    ),
)

_OUTPUT_COLUMNS = (
    "ride_id",
    "pickup_datetime",
    "borough_approximation",
    "passenger_count",
    "trip_distance_km",
    "fare_amount",
)


def anomaly_scores(facts: DataFrame) -> DataFrame:
    """Return each ride's ``anomaly_score``, per-feature contributions and ``main_reason``.

    A feature's score is the log ratio of the modal bin's count to that of the ride's bin in the same
    context: fare is conditioned on trip distance, and distance on pickup area. Numeric features also
    add one for each doubling between the two bins. A ride in every modal bin scores 0, and nulls
    are scored by their frequency. ``facts`` is scanned twice.
    """
    surprisal_lookup = Lookup(_compute_bin_surprisal(facts), ["bin"])
    rides = facts
    for feature in _ANOMALY_FEATURES:
        rides = surprisal_lookup.join_to(rides.withColumn("bin", expr(feature.bin())))
        rides = rides.withColumn(
            f"{feature.name}_score", feature.weight * col("surprise")
        ).drop("bin", "surprise")
    score_columns = [f"{feature.name}_score" for feature in _ANOMALY_FEATURES]
    reason_clauses = " ".join(
        f"WHEN {feature.name}_score THEN '{feature.name}'"
        for feature in _ANOMALY_FEATURES
    )
    return rides.selectExpr(
        *_OUTPUT_COLUMNS,
        f"{' + '.join(score_columns)} AS anomaly_score",
        f"CASE greatest({', '.join(score_columns)}) WHEN 0 THEN 'none' {reason_clauses} END AS main_reason",
        *score_columns,
    )


def _compute_bin_surprisal(facts: DataFrame) -> DataFrame:
    """Build all feature histograms in one pass and return the surprisal (``surprise``) of each ``bin``."""
    bins = [
        expr(f"struct({feature.bin()} AS bin, {feature.per_doubling} AS per_doubling)")
        for feature in _ANOMALY_FEATURES
    ]
    counts = (
        facts.select(inline(array(*bins)))
        .groupBy("bin", "per_doubling")
        .agg(count("*").alias("rides"))
    )
    modal_bin = F.max(struct("rides", "bin.band")).over(
        Window.partitionBy("bin.aspect", "bin.context")
    )
    log2_distance = (
        "coalesce(try_divide(abs(bin.band - commonest.band), per_doubling), 0)"
    )
    return counts.withColumn("commonest", modal_bin).selectExpr(
        "bin", f"ln(commonest.rides / rides) + {log2_distance} AS surprise"
    )
