"""Build all five models or a selected subset."""

from collections.abc import Collection, Iterable
from fnmatch import fnmatchcase
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from farelake.models.base import base_view
from farelake.models.gold import daily_metrics, fact_rides, location_dimension
from farelake.models.scope import ALL_RIDES, Scope
from farelake.models.silver import silver_view
from farelake.plans.staging import get_last_run_no
from farelake.plans.tables import BASE, DAILY, FACTS, LOCATIONS, MODELS, SILVER, STAGING
from farelake.sources.warehouse import Change, Relation, Warehouse

_JOB_NAME = "marts"


def record_marts_watermark(change: Change, run_no: int | None) -> None:
    """Record the staging load up to which the marts are complete, or ``None`` if unknown."""
    change.record_progress(_JOB_NAME, run_no)


def marts_are_up_to_date(warehouse: Warehouse) -> bool:
    """Return whether the marts contain every staged ride, so that the next load can be merged incrementally."""
    return warehouse.progress_of(_JOB_NAME) == get_last_run_no(warehouse)


def select_models(patterns: Iterable[str]) -> list[Relation]:
    """Return the models whose names match any of the glob patterns, such as ``fact_*``, in build order."""
    selected = set()
    for pattern in patterns:
        matches = {name for name in MODELS if fnmatchcase(name, pattern)}
        if not matches:
            raise ValueError(
                f"no model matches {pattern!r}; the models are {', '.join(MODELS)}"
            )
        selected |= matches
    return [model for name, model in MODELS.items() if name in selected]


def define_views(
    change: Change, views: Collection[Relation] = (BASE, SILVER), strict: bool = False
) -> None:
    """Define the base view over staging and the silver view over base. Both reflect new loads without a rebuild."""
    if BASE in views:
        change.define_view(BASE, STAGING, base_view)
    if SILVER in views:
        change.define_view(SILVER, BASE, partial(silver_view, strict=strict))


def build_from_rows(change: Change, staging: DataFrame, strict: bool = False) -> None:
    """Build all five models within a change, from staging rows that may still be unpublished."""
    define_views(change, strict=strict)
    change.replace(FACTS, fact_rides(_build_temp_silver_view(staging, strict)))
    facts = change.written(FACTS)
    change.replace_all(
        {LOCATIONS: location_dimension(facts), DAILY: daily_metrics(facts)}
    )


def build_models(
    warehouse: Warehouse,
    models: Collection[Relation] = tuple(MODELS.values()),
    scope: Scope = ALL_RIDES,
    strict: bool = False,
) -> None:
    """Rebuild only the given models from their published upstream relations.

    ``scope`` filters the rides in the rebuilt tables and never applies to views. The tables are
    published together, so a failed build replaces none of them.
    """
    with warehouse.change() as change:
        define_views(change, models, strict)
    with warehouse.change() as change:
        run_no, facts = get_last_run_no(warehouse), None
        if FACTS in models:
            change.replace(FACTS, fact_rides(scope.narrow(warehouse.read(SILVER))))
        if FACTS in models and (LOCATIONS in models or DAILY in models):
            # The new facts hold the same rides as silver; reuse them to avoid deduplicating staging again.
            facts = change.written(FACTS)
        marts = {}
        if LOCATIONS in models:
            marts[LOCATIONS] = location_dimension(
                scope.narrow(warehouse.read(SILVER)) if facts is None else facts
            )
        if DAILY in models:
            marts[DAILY] = daily_metrics(
                scope.narrow(warehouse.read(FACTS)) if facts is None else facts
            )
        change.replace_all(marts)
        is_full_build = scope == ALL_RIDES and all(
            mart in models for mart in (FACTS, LOCATIONS, DAILY)
        )
        record_marts_watermark(change, run_no if is_full_build else None)


def _build_temp_silver_view(staging: DataFrame, strict: bool) -> DataFrame:
    """Apply the base and silver view definitions to unpublished staging rows through a temporary view."""
    spark = staging.sparkSession
    temp_view_name = f"staging_{uuid4().hex}"
    staging.createTempView(temp_view_name)
    try:
        ctes = f"WITH base AS ({base_view(temp_view_name)}), silver AS ({silver_view('base', strict)})"
        return spark.sql(f"{ctes} SELECT * FROM silver")
    finally:
        spark.catalog.dropTempView(temp_view_name)
