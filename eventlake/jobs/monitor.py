"""Scheduled checks that verify the streams are still writing output."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from eventlake import schemas
from eventlake.operators.lake_listing import MAX_AGE, freshness, is_hidden
from eventlake.sources.lake import SILVER_PREFIX
from eventlake.sources.listing import list_objects
from eventlake.sources.tables import LakeTable


class StaleOutputError(RuntimeError):
    """Raised when the output under a prefix is missing or stale."""


def check_freshness(
    objects: DataFrame,
    prefix: str = SILVER_PREFIX,
    max_age: timedelta = MAX_AGE,
    as_of: datetime | None = None,
) -> str:
    """Report the age of the latest object under a prefix, or raise if it is missing or stale."""
    result = freshness(objects, [prefix], as_of or datetime.now(UTC), max_age).first()
    if result.status == "missing":
        raise StaleOutputError(f"{prefix} is missing: nothing was written there")
    message = f"{prefix} is {result.status}: last written {result.age_minutes:.1f} minutes ago"
    if result.status == "stale":
        raise StaleOutputError(message)
    return message


def write_inventory(
    spark: SparkSession, root_dir: str, output_path: str, prefix: str = ""
) -> LakeTable:
    """List every object under a directory into a new inventory table shared by the monitors."""
    table = LakeTable(
        spark,
        output_path,
        f"{schemas.LAKE_OBJECT_SCHEMA}, hidden BOOLEAN",
        partition_by=(),
    )
    table.create(
        list_objects(spark, root_dir, prefix).withColumn("hidden", is_hidden())
    )
    return table
