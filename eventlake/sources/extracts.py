"""Extracts: a directory with one Parquet dataset, `NAME.parquet`, per platform stage."""

from pyspark.sql import DataFrame, SparkSession

from eventlake import schemas

SCHEMAS = {
    "ingest_requests": schemas.REQUEST_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "bronze_events": schemas.BRONZE_SCHEMA,
    "silver_counts": schemas.SILVER_SCHEMA,
    "index_documents": schemas.INDEX_DOCUMENT_SCHEMA,
    "lake_objects": schemas.LAKE_OBJECT_SCHEMA,
    "bulk_responses": schemas.BULK_RESPONSE_SCHEMA,
    "campaigns": schemas.CAMPAIGN_SCHEMA,
    "exchange_rates": schemas.EXCHANGE_RATE_SCHEMA,
}


def extract_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(extract_path(data_dir, name))
