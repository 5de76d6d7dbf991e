"""Data lake layout: the location of each table under a single root directory."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from eventlake import schemas
from eventlake.sources.changelog import BatchedTable, Changelog
from eventlake.sources.tables import LakeTable
from eventlake.sources.workspace import new_scratch_path

BRONZE_PREFIX = "bronze/user_events/"
SILVER_PREFIX = "silver/user_metrics/"
# The `section` expression for changelogs keyed by window: the epoch day of the window start.
WINDOW_DAY = "unix_seconds(window_start) DIV 86400"


@dataclass(frozen=True)
class Lake:
    """A data lake rooted at a directory on any storage that Spark can access."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake that is deleted at process exit."""
        return cls(spark, new_scratch_path(spark, "lake"))

    @property
    def bronze(self) -> LakeTable:
        """All raw events, partitioned by event date."""
        return self.table(BRONZE_PREFIX, schemas.BRONZE_SCHEMA)

    @property
    def silver(self) -> LakeTable:
        """Final counts per closed one-minute window and event type."""
        return self.table(SILVER_PREFIX, schemas.SILVER_SCHEMA)

    @property
    def running_counts(self) -> Changelog:
        """Every revision of the serving counts, with the arrival time of its latest event."""
        schema = f"{schemas.SERVING_SCHEMA}, last_arrival TIMESTAMP"
        return self.changelog(
            "serving/running_counts", schema, schemas.WINDOW_KEY, WINDOW_DAY
        )

    @property
    def current_counts(self) -> LakeTable:
        """Exactly one row per minute and event type, for readers that cannot merge revisions."""
        schema = f"{schemas.SERVING_SCHEMA}, hour INT"
        return self.table(
            "serving/current_counts", schema, partition_by=("date", "hour")
        )

    @property
    def rejected_requests(self) -> LakeTable:
        """Request bodies that failed event schema validation, with the rejection reasons."""
        return self.table(
            "rejected/requests", schemas.REJECTED_REQUEST_SCHEMA, partition_by=()
        )

    @property
    def campaigns(self) -> LakeTable:
        """The campaign lookup table, loaded by an external system."""
        return self.table(
            "registers/campaigns", schemas.CAMPAIGN_SCHEMA, partition_by=()
        )

    @property
    def exchange_rates(self) -> LakeTable:
        """Exchange rates to US dollars, loaded by an external system."""
        return self.table(
            "registers/exchange_rates", schemas.EXCHANGE_RATE_SCHEMA, partition_by=()
        )

    def path(self, name: str) -> str:
        """Resolve a relative path against the lake root."""
        return f"{self.root.rstrip('/')}/{name.rstrip('/')}"

    def table(
        self, name: str, schema: str, partition_by: tuple[str, ...] = ("date",)
    ) -> LakeTable:
        """Open a Parquet table in the lake."""
        return LakeTable(self.spark, self.path(name), schema, partition_by)

    def batched(self, name: str, schema: str) -> BatchedTable:
        """Open a lake table that a stream writes one micro-batch at a time."""
        return BatchedTable(self.spark, self.path(name), schema)

    def changelog(
        self, name: str, schema: str, keys: tuple[str, ...], section: str = "0"
    ) -> Changelog:
        """Open a changelog in the lake."""
        return Changelog(self.batched(name, schema), keys, section)

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return self.path(f"checkpoints/{stream_name}")
