"""Register lake directories in the Spark catalog so they can be queried by name in SQL."""

import json
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from eventlake.sources.filesystem import Location
from eventlake.sources.tables import LakeTable

_SCHEMA_WATERMARK_PROPERTY = "eventlake.schemas_read_until"
# A file becomes visible when its job commits, but keeps its earlier modification time.
_MAX_WRITE_DURATION = timedelta(days=1)


def register_table(table: LakeTable, name: str) -> None:
    """Register a directory as an external table, or sync its catalog entry with the files.

    Columns added by newer files are appended to the table schema and new partitions are
    discovered. Only files written since the last registration are scanned and none are
    modified, so registration is idempotent.
    """
    spark, started_at = table.spark, datetime.now(UTC)
    # A file sink's partitions come from its metadata log, so they are always up to date.
    partition_cols = () if table.has_sink_log() else table.partition_by
    if spark.catalog.tableExists(name):
        _update_external_table(table, name)
    else:
        _create_external_table(table, name, discover_schema(table), partition_cols)
    watermark_property = f"'{_SCHEMA_WATERMARK_PROPERTY}' = '{started_at - _MAX_WRITE_DURATION:%Y-%m-%dT%H:%M:%S}'"
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ({watermark_property})",
        args={"name": name},
    )
    if partition_cols:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def discover_schema(
    table: LakeTable,
    partition_paths: Sequence[str] | None = None,
    after: str | None = None,
) -> StructType:
    """Merge the file schemas in a Spark job and append any missing declared columns.

    The scan can be limited to `partition_paths` and to files modified `after` a UTC timestamp.
    Partition columns keep their declared types, which cannot be inferred from a lone null partition.
    """
    options = {"mergeSchema": True} | (
        {"modifiedAfter": after, "timeZone": "UTC"} if after else {}
    )
    try:
        merged_schema = (
            table.spark.read.options(**options)
            .parquet(*(partition_paths or [table.path]))
            .schema
        )
    except AnalysisException as error:
        if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
        merged_schema = StructType()
    data_schema = StructType(
        [field for field in merged_schema if field.name not in table.partition_by]
    )
    declared_schema = StructType.fromDDL(table.schema)
    return StructType(
        [
            *data_schema,
            *(
                field
                for field in declared_schema
                if field.name not in data_schema.names
            ),
        ]
    )


def _create_external_table(
    table: LakeTable, name: str, schema: StructType, partition_cols: tuple[str, ...]
) -> None:
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    table.spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING PARQUET {partition_clause} LOCATION :path",
        args={"name": name, "path": Location(table.spark, table.path).uri()},
    )


def _update_external_table(table: LakeTable, name: str) -> None:
    spark, sql_args = table.spark, {"name": name}
    [(metadata,)] = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args=sql_args
    ).collect()
    metadata = json.loads(metadata)
    if (
        Location(spark, unquote(metadata["location"])).uri()
        != Location(spark, table.path).uri()
    ):
        raise ValueError(
            f"the table {name} already stands for another folder: {metadata['location']}"
        )
    schema = discover_schema(
        table,
        after=metadata.get("table_properties", {}).get(_SCHEMA_WATERMARK_PROPERTY),
    )
    existing_cols = {column["name"] for column in metadata["columns"]}
    if new_fields := StructType(
        [field for field in schema if field.name not in existing_cols]
    ):
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({new_fields.toDDL()})",
            args=sql_args,
        )
