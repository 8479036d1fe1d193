"""Load jobs for exports of other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.sources.exports import load_csv_export, load_json_export
from tablewise.sources.schemas import GUESTS, ORDER_REQUESTS


def load_guests_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a CSV export of the guests; damaged records go to quarantine with their text."""
    return load_csv_export(spark, path, GUESTS, "loads/guests")


def load_order_requests_json(spark: SparkSession, path: str) -> DataFrame:
    """Load a JSON export of basket requests with their nested items; damaged lines go to quarantine."""
    return load_json_export(spark, path, ORDER_REQUESTS, "loads/order_requests")
