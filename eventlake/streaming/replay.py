"""Replay archived rows into a streaming application in their original arrival batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, unix_micros, unix_seconds

from eventlake.functions.times import HOUR, bucket_start
from eventlake.sources.filesystem import Location
from eventlake.sources.workspace import new_scratch_path
from eventlake.streaming.runner import NO_TRIGGER_DELAY, Output, run, running


class Replay:
    """Stages rows as numbered deliveries and releases them into the `inbox` directory.

    A delivery can contain any number of files and is released by renaming its directory. A stream
    sees the whole delivery at once if renames are atomic, or on any store if released between runs.
    """

    def __init__(self, df: DataFrame, delivery: Column):
        self._spark = df.sparkSession
        scratch_dir = new_scratch_path(self._spark, "replay")
        self._held = f"{scratch_dir}/held"
        self.inbox = f"{scratch_dir}/inbox"
        deliveries_df = df.withColumn("delivery", delivery.cast("long"))
        deliveries_df.write.partitionBy("delivery").parquet(self._held)
        Location(self._spark, self.inbox).make_folder()

    @classmethod
    def hourly(cls, df: DataFrame, arrival_col: str) -> "Replay":
        """Create one delivery per UTC hour of arrival time."""
        return cls(df, unix_seconds(bucket_start(arrival_col, HOUR)))

    @classmethod
    def in_halves(cls, df: DataFrame, arrival_col: str) -> "Replay":
        """Create two deliveries: rows up to the mean arrival time, and rows after it."""
        return cls(
            df,
            unix_micros(arrival_col) > df.agg(avg(unix_micros(arrival_col))).scalar(),
        )

    def waiting(self) -> list[int]:
        """Return the IDs of pending deliveries, oldest first."""
        partition_paths = Location(self._spark, f"{self._held}/delivery=*").matches()
        return sorted(int(path.rpartition("=")[2]) for path in partition_paths)

    def release(self, delivery: int) -> None:
        """Move a delivery into the inbox. This is a no-op for an empty delivery."""
        staged_dir = Location(self._spark, f"{self._held}/delivery={delivery}")
        if staged_dir.exists():
            staged_dir.move_to(f"{self.inbox}/{delivery}")

    def feed(self, *outputs: Output) -> None:
        """Run the outputs, releasing each delivery after the previous one is processed."""
        with running(*outputs, every=NO_TRIGGER_DELAY) as queries:
            for delivery in self.waiting():
                self.release(delivery)
                for query in queries:
                    query.processAllAvailable()

    def feed_with_restarts(self, *outputs: Output) -> None:
        """Release deliveries one at a time, restarting the outputs from their checkpoints."""
        for delivery in self.waiting():
            self.release(delivery)
            run(*outputs)
