"""Input helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from farelake.models.gold import build_facts_from_staging
from farelake.models.scope import ALL_RIDES, Scope
from farelake.plans.build import build_models
from farelake.plans.tables import STAGING
from farelake.schemas import STAGING_TYPES
from farelake.sources.dataset import Dataset
from farelake.sources.scratch import materialize
from farelake.sources.warehouse import Relation, Warehouse


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).staging()


def build_facts(
    spark: SparkSession, folder: str, scope: Scope = ALL_RIDES
) -> DataFrame:
    """Build the facts lazily from staging, for reports that read them once."""
    return build_facts_from_staging(scope.candidates(read_staging(spark, folder)))


def materialize_facts(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Materialize the given fact columns in a scratch table, for reports that read them several times."""
    return materialize(build_facts(spark, folder).select(*columns))


def build_temp_warehouse(
    spark: SparkSession, folder: str, *models: Relation
) -> Warehouse:
    """Create a temporary warehouse over the dataset's staging table and build the given models."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.change() as change:
        change.attach(STAGING, Dataset(spark, folder).path(STAGING.name), STAGING_TYPES)
    build_models(warehouse, models)
    return warehouse
