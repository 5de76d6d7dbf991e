"""Schema evolution: add columns to a lake table without rewriting existing files."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from eventlake.operators.attributes import get_attribute
from eventlake.sources.tables import LakeTable


def append_with_promoted_columns(
    events: DataFrame, table: LakeTable, column_types: Mapping[str, str]
) -> LakeTable:
    """Append events with selected metadata keys promoted to columns of the given Spark types.

    A typed column can be filtered and summed without reading the whole map. Returns the table
    with its evolved schema; the new columns are null for rows in older files.
    """
    added_ddl = ", ".join(
        f"`{key}` {spark_type}" for key, spark_type in column_types.items()
    )
    evolved_table = replace(table, schema=f"{table.schema}, {added_ddl}")
    evolved_table.append(
        events.withColumns(
            {
                key: get_attribute(key, spark_type)
                for key, spark_type in column_types.items()
            }
        )
    )
    return evolved_table
