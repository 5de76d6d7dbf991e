"""Cross-batch state for `foreachBatch` logic that Spark's keyed state cannot express."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from eventlake.sources.filesystem import Location
from eventlake.sources.lake import Lake
from eventlake.sources.tables import create_empty_df


@dataclass(frozen=True)
class BatchState:
    """Rows or an integer passed between micro-batches, stored in the stream's checkpoint location.

    Even and odd batches write to separate directories. A batch that fails midway therefore leaves
    its input state intact, and reads the same state when it is replayed.
    """

    lake: Lake
    stream: str

    def rows_before(self, batch_id: int, schema: str) -> DataFrame:
        """Read the rows saved by the previous batch."""
        if batch_id == 0:
            return create_empty_df(self.lake.spark, schema)
        return self.lake.spark.read.schema(schema).parquet(
            self._path(batch_id - 1, "rows")
        )

    def save_rows(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Save rows for the next batch, and return a DataFrame backed by the saved files."""
        df.write.mode("overwrite").parquet(self._path(batch_id, "rows"))
        return self.rows_before(batch_id + 1, df.schema.toDDL())

    def number_before(self, batch_id: int) -> int | None:
        """Return the integer saved by the previous batch, or None if there is none."""
        text = Location(self.lake.spark, self._path(batch_id - 1, "number")).read_text()
        return int(text) if text else None

    def save_number(self, value: int | None, batch_id: int) -> None:
        """Save an integer for the next batch."""
        text = "" if value is None else str(value)
        Location(self.lake.spark, self._path(batch_id, "number")).write_text(text)

    def _path(self, batch_id: int, name: str) -> str:
        slot = "odd" if batch_id % 2 else "even"
        return f"{self.lake.progress(self.stream)}/handover/{slot}/{name}"
