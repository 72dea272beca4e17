from datetime import date

import pytest

from farelake.functions.geo import BoundingBox
from farelake.models.gold import build_facts_from_staging
from farelake.models.scope import ALL_RIDES, BUSINESS_SCOPE, Scope
from tests.support.compare import to_sorted_tuples
from tests.support.samples import staged, make_staging_df


def test_partial_overrides_preserve_other_defaults():
    assert Scope.from_json("{}") == ALL_RIDES
    scope = Scope.from_json(
        '{"filter_end_date": "2015-01-31", "filter_min_lon": -74.05}'
    )
    assert scope == Scope(
        last_date=date(2015, 1, 31), box=BoundingBox(-74.05, -73.7, 40.5, 40.9)
    )


@pytest.mark.parametrize(
    "overrides",
    [
        "{",
        "[]",
        '{"filter_colour": 1}',
        '{"filter_start_date": "soon"}',
        '{"filter_start_date": "2015-02-01", "filter_end_date": "2015-01-01"}',
        '{"filter_min_lon": null}',
        '{"filter_min_lat": NaN}',
        '{"filter_min_lat": 41}',
    ],
)
def test_invalid_overrides_are_rejected(overrides):
    with pytest.raises(ValueError):
        Scope.from_json(overrides)


def test_scope_bounds_are_inclusive(spark):
    rows = [
        staged(
            fare_amount=1.0,
            pickup_datetime="2015-01-01 00:00:00",
            pickup_longitude=-74.05,
        ),
        staged(
            fare_amount=2.0,
            pickup_datetime="2015-01-31 23:59:59-05:00",
            pickup_latitude=40.58,
        ),
        staged(fare_amount=3.0, pickup_datetime="2015-02-01 00:00:00"),
        staged(fare_amount=4.0, pickup_longitude=-74.050001),
    ]
    filtered_df = BUSINESS_SCOPE.narrow(
        build_facts_from_staging(make_staging_df(spark, rows))
    )
    assert to_sorted_tuples(filtered_df, "fare_amount") == [(1.0,), (2.0,)]
