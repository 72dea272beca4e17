"""Predict a trip's fare or duration from its pickup time and its pickup and dropoff coordinates."""

from dataclasses import dataclass
from datetime import date
from math import log

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from farelake.functions.geo import DROPOFF_IN_AREA, KM_PER_LATITUDE, KM_PER_LONGITUDE
from farelake.models.silver import ASSUMED_TRIP_MINUTES, PICKUP_TIME
from farelake.schemas import COORDINATES
from farelake.sources.scratch import materialize, scratch_scope

_DEFAULT_FARE = 10.0

_EAST_KM = f"{KM_PER_LONGITUDE}D * (dropoff_longitude - pickup_longitude)"
_NORTH_KM = f"{KM_PER_LATITUDE}D * (dropoff_latitude - pickup_latitude)"
_DISTANCE_KM = f"hypot({_EAST_KM}, {_NORTH_KM})"
_INPUT_EXPRESSIONS = {
    "_log_km": f"ln(1 + {_DISTANCE_KM})",
    "_log_street_km": f"ln(1 + abs({_EAST_KM}) + abs({_NORTH_KM}))",
    # Traffic barely affects the fixed component of a very short trip, so its effect ramps up with distance.
    "_on_the_road": f"{_DISTANCE_KM} / ({_DISTANCE_KM} + 1)",
    "_hour": f"hour({PICKUP_TIME})",
    "_weekend": f"weekday({PICKUP_TIME}) >= 5",
}
_FEATURES = (
    *(f"greatest(_log_km - log1p({knot}D), 0D)" for knot in (0, 0.5, 1, 2, 5, 10, 20)),
    *(f"IF(_hour = {hour}, _on_the_road, 0D)" for hour in range(1, 24)),
    "IF(_weekend, _on_the_road, 0D)",
    "IF(_hour BETWEEN 7 AND 19, _log_km, 0D)",
    "_log_street_km - _log_km",
    *COORDINATES,
)

# Huber threshold in natural log units: examples with a larger absolute residual are downweighted proportionally.
_OUTLIER_RESIDUAL = 0.2


@dataclass(frozen=True)
class TripModel:
    """A log-linear regression for a positive target, so that distance and traffic effects are multiplicative.

    Training aggregates the normal equations on the executors, and scoring is a plain column expression.
    """

    regression: GeneralizedLinearRegressionModel

    @classmethod
    def fit(cls, trips: DataFrame, target: str, default: float) -> "TripModel":
        """Fit the ``target`` expression, then refit with outliers such as negotiated fares downweighted.

        If ``trips`` is empty, the model predicts ``default``.
        """
        estimator = GeneralizedLinearRegression(
            family="gaussian", regParam=1e-5, weightCol="weight"
        )
        features = array_to_vector(expr(f"array({', '.join(_FEATURES)})")).alias(
            "features"
        )
        with scratch_scope():
            train_df = materialize(
                _with_input_columns(trips).selectExpr(
                    *_INPUT_EXPRESSIONS, *COORDINATES, f"ln({target}) AS label"
                )
            )
            if train_df.isEmpty():
                zeros = [
                    lit(0).cast(dtype).alias(name) for name, dtype in train_df.dtypes
                ]
                train_df = (
                    trips.sparkSession.range(1)
                    .select(*zeros)
                    .withColumn("label", lit(log(default)))
                )
            initial_model = cls(
                estimator.fit(
                    train_df.select(features, "label", lit(1.0).alias("weight"))
                )
            )
            weight = expr(
                f"1 / greatest(1D, abs(label - ({initial_model._logarithm()})) / {_OUTLIER_RESIDUAL}D) AS weight"
            )
            return cls(estimator.fit(train_df.select(features, "label", weight)))

    @classmethod
    def load(cls, path: str) -> "TripModel":
        return cls(GeneralizedLinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.regression.save(path)

    def predict(self, trips: DataFrame, output_column: str) -> DataFrame:
        """Add a prediction rounded to two decimal places. It is finite and positive even for extreme coordinates."""
        prediction = expr(
            f"round(least(greatest(exp({self._logarithm()}), 0.01D), 1e6), 2)"
        )
        return _with_input_columns(trips).select(
            *trips.columns, prediction.alias(output_column)
        )

    def _logarithm(self) -> str:
        terms = [
            f"{coef}D * ({feature})"
            for coef, feature in zip(
                self.regression.coefficients.toArray().tolist(), _FEATURES
            )
        ]
        return " + ".join([f"{self.regression.intercept}D", *terms])


def train_fare_model(facts: DataFrame, before: date) -> TripModel:
    """Train a fare model on rides before the cutoff date that have a fare and end in the service area."""
    train_df = facts.filter(
        f"{DROPOFF_IN_AREA} AND fare_amount IS NOT NULL AND pickup_date < DATE '{before}'"
    )
    return TripModel.fit(train_df, "fare_amount", _DEFAULT_FARE)


def predict_fares(facts: DataFrame, model: TripModel, since: date) -> DataFrame:
    """Return a ``predicted_fare`` for rides on or after ``since``, and earlier rides with a null cleaned fare."""
    scoring_df = facts.filter(
        f"{DROPOFF_IN_AREA} AND (fare_amount IS NULL OR pickup_date >= DATE '{since}')"
    )
    return model.predict(scoring_df, "predicted_fare").select(
        "ride_id", "pickup_date", "fare_amount", "predicted_fare"
    )


def train_duration_model(trips: DataFrame, before: date) -> TripModel:
    """Train a duration model (in minutes) on timed trips before the cutoff date. It can score any fact table ride."""
    return TripModel.fit(
        trips.filter(f"pickup_date < DATE '{before}'"),
        "duration_seconds / 60",
        ASSUMED_TRIP_MINUTES,
    )


def _with_input_columns(trips: DataFrame) -> DataFrame:
    return trips.selectExpr(
        "*",
        *(f"{expression} AS {name}" for name, expression in _INPUT_EXPRESSIONS.items()),
    )
