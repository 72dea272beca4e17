"""End-to-end pipeline in one job: CSV exports -> topic -> lake -> staging -> marts."""

from farelake.plans.publish import publish_csv
from farelake.plans.refresh import full_refresh
from farelake.plans.staging import LoadResult
from farelake.sources.lake import FolderLake
from farelake.sources.topic import Topic
from farelake.sources.warehouse import Warehouse
from farelake.streaming.ingest import LakeConsumer


def csv_to_marts(
    csv_path: str, topic: Topic, lake_root: str, warehouse: Warehouse
) -> LoadResult | None:
    """Publish the exports, ingest the topic's backlog into the lake and refresh the warehouse from it."""
    publish_csv(csv_path, topic, rejects_path=f"{lake_root}/rejected_rows")
    return topic_to_marts(topic, lake_root, warehouse)


def topic_to_marts(
    topic: Topic, lake_root: str, warehouse: Warehouse, date_by_message: bool = False
) -> LoadResult | None:
    """Ingest the topic's backlog, then refresh the warehouse from the whole lake, including other writers' data."""
    LakeConsumer(
        topic, lake_root, date_by_message=date_by_message
    ).start().awaitTermination()
    return full_refresh(FolderLake(warehouse.spark, lake_root), warehouse)
