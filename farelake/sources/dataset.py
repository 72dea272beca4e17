"""A dataset is a directory with a Parquet snapshot of the ride data at each pipeline stage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelake.schemas import STAGING_SCHEMA
from farelake.sources.lake import Lake, open_lake
from farelake.sources.topic import Topic, open_topic


@dataclass(frozen=True)
class Dataset:
    """Access to the snapshots under ``folder``. Each is a Parquet file or a directory of Parquet files."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def exports(self) -> str:
        """Return the path of the archived CSV exports."""
        return self.path("ride_csv_lines")

    def topic(self) -> Topic:
        return open_topic(self.spark, self.path("ride_messages"))

    def lake(self) -> Lake:
        return open_lake(self.spark, self.path("lake_objects"))

    def staging(self) -> DataFrame:
        """Read the staging table as loaded, before any deduplication or cleaning."""
        return self.spark.read.schema(STAGING_SCHEMA).parquet(
            self.path("rides_staging")
        )

    def delta(self) -> DataFrame:
        """Read the next incremental staging load, which has not been merged yet."""
        return self.spark.read.schema(STAGING_SCHEMA).parquet(
            self.path("staging_delta")
        )
