"""Entry points for the two end-to-end pipelines from export files to a dashboard.

Each pipeline stores all its data and state under one ``workspace``. A new run resumes where the last one ended.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.jobs.dashboards import refresh_warehouse_dashboard
from tillstream.jobs.publishing import start_file_publisher
from tillstream.sources.folders import Folder, Location
from tillstream.streaming.reports import start_running_reports
from tillstream.streaming.warehouse import start_warehouse_loader


class Workspace:
    """The standard directory layout of a deployment."""

    def __init__(self, spark: SparkSession, location: Location):
        self.root = Folder(spark, location)
        self.topics = self.root / "topics"
        self.sale_topic = self.topics / "sales"
        self.warehouse = self.root / "warehouse"
        self.set_aside = self.root / "set_aside"
        self.output = self.root / "output"
        self.checkpoints = self.root / "checkpoints"


def run_warehouse_path(
    spark: SparkSession, inbox: Location, workspace: Workspace
) -> dict[str, DataFrame]:
    """Publish the new files in ``inbox``, load the topic into the warehouse, and refresh its dashboard."""
    _start_publisher(spark, inbox, workspace, availableNow=True).awaitTermination()
    start_warehouse_loader(
        spark,
        workspace.sale_topic,
        workspace.warehouse,
        workspace.checkpoints / "loader",
        availableNow=True,
    ).awaitTermination()
    return refresh_warehouse_dashboard(spark, workspace.warehouse, workspace.output)


def start_report_path(
    spark: SparkSession, inbox: Location, workspace: Workspace, **trigger: Any
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the streaming queries that publish new files in ``inbox`` and update the six sales reports."""
    publisher = _start_publisher(spark, inbox, workspace, **trigger)
    try:
        if trigger.get("availableNow"):
            publisher.awaitTermination()
        checkpoint = workspace.checkpoints / "reports"
        return publisher, start_running_reports(
            spark, workspace.sale_topic, workspace.topics, checkpoint, **trigger
        )
    except BaseException:
        publisher.stop()
        raise


def _start_publisher(
    spark: SparkSession, inbox: Location, workspace: Workspace, **trigger: Any
) -> StreamingQuery:
    checkpoint = workspace.checkpoints / "publisher"
    return start_file_publisher(
        spark, inbox, workspace.sale_topic, workspace.set_aside, checkpoint, **trigger
    )
