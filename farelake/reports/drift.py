"""Distribution drift detection between incoming and previously loaded rides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, try_divide

from farelake.functions.geo import PICKUP

MEASURES = (
    "fare_amount",
    "trip_distance_km",
    "passenger_count",
    "pickup_hour",
    *PICKUP,
)

# Critical value of the Kolmogorov distribution at the 1% significance level.
KS_CRITICAL_VALUE_1PCT = 1.63

_GROUP_KEYS = ["borough_approximation", "measure"]
_SAMPLE_LABELS = ("old", "new")


def load_drift(
    facts: DataFrame,
    incoming: DataFrame,
    measures: Sequence[str] = MEASURES,
    critical_value: float = KS_CRITICAL_VALUE_1PCT,
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic for each measure, per borough and overall (``ALL``).

    New rides are those in ``incoming`` but not in ``facts``. ``max_gap`` is the maximum difference between the
    samples' empirical CDFs, ignoring nulls. Both it and ``drifted`` are null if either sample has no non-null values.

    Values are pre-aggregated before the shuffle and sorted in narrow buckets, so no task processes a whole borough.
    """
    columns = [
        "borough_approximation",
        *(col(name).cast("double") for name in measures),
    ]
    new_rides = incoming.join(facts, "ride_id", "left_anti").select(
        *columns, lit("new").alias("side")
    )
    rides = facts.select(*columns, lit("old").alias("side")).union(new_rides)
    values = rides.unpivot(
        ["borough_approximation", "side"], list(measures), "measure", "value"
    )
    value_counts = (
        values.withColumn(
            "borough_approximation", explode(array("borough_approximation", lit("ALL")))
        )
        .groupBy(*_GROUP_KEYS, "value")
        .agg(
            *(
                expr(f"count(value) FILTER (WHERE side = '{label}') AS {label}")
                for label in _SAMPLE_LABELS
            )
        )
    )
    # Values in a bucket differ by about 1 part in 100,000, or roughly 60 metres at these longitudes.
    bucketed = value_counts.withColumn(
        "band", expr("coalesce(rint(signum(value) * log1p(abs(value)) * 1e5), 0)")
    )
    group_window = Window.partitionBy(_GROUP_KEYS)
    bucket_window = Window.partitionBy(*_GROUP_KEYS, "band").orderBy("value")
    bucket_offsets = (
        bucketed.groupBy(*_GROUP_KEYS, "band")
        .agg(*(F.sum(label).alias(label) for label in _SAMPLE_LABELS))
        .select(
            *_GROUP_KEYS,
            "band",
            *(
                (F.sum(label).over(group_window.orderBy("band")) - col(label)).alias(
                    f"{label}_before"
                )
                for label in _SAMPLE_LABELS
            ),
            *(
                F.sum(label).over(group_window).alias(f"{label}_values")
                for label in _SAMPLE_LABELS
            ),
        )
    )
    old_cdf, new_cdf = (
        try_divide(
            col(f"{label}_before") + F.sum(label).over(bucket_window), f"{label}_values"
        )
        for label in _SAMPLE_LABELS
    )
    cdf_gaps = bucketed.join(bucket_offsets, [*_GROUP_KEYS, "band"]).withColumn(
        "gap", F.abs(old_cdf - new_cdf)
    )
    ks_statistics = cdf_gaps.groupBy(*_GROUP_KEYS, "old_values", "new_values").agg(
        F.max("gap").alias("max_gap")
    )
    threshold = critical_value * expr(
        "sqrt(try_divide(1, old_values) + try_divide(1, new_values))"
    )
    return ks_statistics.withColumn("drifted", col("max_gap") > threshold)
