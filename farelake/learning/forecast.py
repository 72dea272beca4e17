"""Week-ahead forecast of hourly demand per borough."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    lit,
    try_divide,
    weekday,
)

from farelake.sources.scratch import materialize

_HOURLY_KEYS = ["borough_approximation", "pickup_date", "pickup_hour"]

# Forecast factors from coarse to fine, each with its prior strength: the ride count at which shrinkage is 50%.
_FACTORS = (
    (("borough_approximation",), 0),
    (("pickup_hour",), 5),
    (("weekday",), 20),
    (("weekend", "pickup_hour"), 20),
    (("weekday", "pickup_hour"), 200),
    (("borough_approximation", "pickup_hour"), 200),
    (("borough_approximation", "weekday", "pickup_hour"), 1000),
    # Shrinkage shifts each borough's total, so refit its baseline level.
    (("borough_approximation",), 0),
)


def forecast_week(
    facts: DataFrame, start: date, half_life_weeks: float = 8
) -> DataFrame:
    """Return forecast and actual rides for each of the 168 hours from ``start``, for boroughs with earlier rides.

    The forecast is a borough's baseline level times hour and weekday factors, scaled by growth over
    the last two weeks. Factors with little data shrink towards one, so low-volume boroughs follow
    citywide seasonality. All history is used, but old, low-volume and outlier days are downweighted.
    """
    facts_until_horizon = facts.filter(
        f"pickup_date < DATE '{start + timedelta(weeks=1)}'"
    )
    hourly_counts = materialize(
        facts_until_horizon.groupBy(_HOURLY_KEYS).agg(count("*").alias("rides"))
    )
    history = hourly_counts.filter(f"pickup_date < DATE '{start}'")
    day_weights = materialize(_compute_day_weights(history, half_life_weeks))

    seasonal_keys = ["borough_approximation", "weekday", "pickup_hour"]
    weighted_counts = (
        history.join(day_weights, "pickup_date")
        .groupBy(seasonal_keys)
        .agg(expr("sum(rides * weight) AS seen"))
    )
    grid = (
        _build_forecast_grid(history, start)
        .join(weighted_counts, seasonal_keys, "left")
        .join(
            day_weights.groupBy("weekday").agg(F.sum("weight").alias("days")),
            "weekday",
            "left",
        )
        .join(hourly_counts, _HOURLY_KEYS, "left")
        .fillna(0)
        .withColumn("rate", lit(1.0))
    )
    for group_keys, prior in _FACTORS:
        window = Window.partitionBy(*group_keys)
        factor = try_divide(
            F.sum("seen").over(window) + prior,
            expr("sum(rate * days)").over(window) + prior,
        )
        grid = grid.withColumn("rate", col("rate") * coalesce(factor, lit(0.0)))

    recent_days = day_weights.filter("age < 14")
    growth = recent_days.selectExpr(
        "coalesce((sum(weight * day_rides) + 200) / (sum(weight * usual) + 200), 1)"
    ).scalar()
    forecast = F.round(col("rate") * growth, 4)
    return grid.select(
        *_HOURLY_KEYS,
        col("rides").alias("actual_rides"),
        forecast.alias("forecast_rides"),
    )


def _compute_day_weights(hourly_counts: DataFrame, half_life_weeks: float) -> DataFrame:
    """Return each day's ``age``, ``weight`` and the weighted mean ride count for its weekday (``usual``).

    There is one row per date, so the result stays small. A day is low-volume if it has under a tenth of the
    ride-weighted median daily count, as dates from faulty meter clocks do. Age is measured from the latest day
    that is not low-volume. A day is an outlier if it is far from its weekday's median (holidays, storms, outages).
    """
    daily_counts = materialize(
        hourly_counts.groupBy("pickup_date").agg(F.sum("rides").alias("day_rides"))
    )
    min_rides = daily_counts.selectExpr(
        "coalesce(percentile(day_rides, 0.5, day_rides) / 10, 1)"
    ).first()[0]
    latest_date = (
        daily_counts.filter(col("day_rides") >= min_rides)
        .selectExpr("max(pickup_date)")
        .scalar()
    )
    days_with_age = daily_counts.withColumns(
        {
            "weekday": weekday("pickup_date"),
            "age": F.abs(datediff(latest_date, "pickup_date")),
        }
    )
    base_weight = f"pow(0.5, age / {7 * half_life_weeks}D) * pow(least(1, day_rides / {min_rides}D), 2)"
    weekday_window = "OVER (PARTITION BY weekday)"
    deviation = "(day_rides - typical) / (0.15 * typical + 3 * sqrt(typical))"
    return (
        days_with_age.selectExpr("*", f"{base_weight} AS trust")
        .selectExpr(
            "*",
            f"percentile(day_rides, 0.5, bigint(1000 * trust * day_rides)) {weekday_window} AS typical",
        )
        .selectExpr("*", f"trust / (1 + coalesce(pow({deviation}, 8), 0)) AS weight")
        .selectExpr(
            "*",
            f"try_divide(sum(weight * day_rides) {weekday_window}, sum(weight) {weekday_window}) AS usual",
        )
    )


def _build_forecast_grid(history: DataFrame, start: date) -> DataFrame:
    hours = (
        history.select("borough_approximation")
        .distinct()
        .selectExpr("*", "explode(sequence(0, 167)) AS n")
    )
    grid = hours.selectExpr(
        "borough_approximation",
        f"date_add(DATE '{start}', int(n DIV 24)) AS pickup_date",
        "n % 24 AS pickup_hour",
    )
    return grid.selectExpr(
        "*", "weekday(pickup_date) AS weekday", "weekday(pickup_date) >= 5 AS weekend"
    )
