"""Jobs that export individual collections as JSON Lines and return them read back and flattened."""

from pyspark.sql import DataFrame, SparkSession

from shopweave.loading.export import write_documents
from shopweave.model.clean import CleanData
from shopweave.model.documents import (
    flatten_campaigns,
    explode_array_field,
    flatten_user_devices,
)
from shopweave.model.shapes import DEVICE_OVERFLOW_COLLECTION
from shopweave.sources.scratch import frees_scratch


@frees_scratch
def message_documents(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Export one document per message, with its behaviours embedded in chronological order."""
    return explode_array_field(
        _export_collection(spark, source, location, "messages"), "behaviors"
    )


@frees_scratch
def campaign_documents(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Export one document per retained campaign, with its applicable sub-documents."""
    return flatten_campaigns(_export_collection(spark, source, location, "campaigns"))


@frees_scratch
def user_documents(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Export one document per user with their devices. Very long lists use overflow documents."""
    data = CleanData.read(spark, source, shared=True)
    return flatten_user_devices(
        write_documents(data, location, only=["users", DEVICE_OVERFLOW_COLLECTION])
    )


@frees_scratch
def product_documents(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Export one keyed document per combination of product, brand and category."""
    return _export_collection(spark, source, location, "products")


def _export_collection(
    spark: SparkSession, source: str, location: str | None, name: str
) -> DataFrame:
    return write_documents(CleanData.read(spark, source), location, only=[name])[name]
