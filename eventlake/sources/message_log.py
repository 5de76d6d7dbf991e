"""The log of keyed event messages: a Kafka topic, or a Parquet directory with the same columns."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, xxhash64

from eventlake import schemas
from eventlake.sources.filesystem import Location
from eventlake.sources.tables import LakeTable, Sink, create_empty_df

DEFAULT_TOPIC = "user_events_raw"

_HEADERS_SCHEMA = "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
_PUBLISHED_COLUMNS = ("key", "value", "headers")


class MessageLog(Protocol):
    """Producers set `key`, `value` and `headers`; the log adds partition, offset and timestamp."""

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages."""

    def publish_stream(self, messages: DataFrame) -> Sink:
        """Build a streaming sink that appends messages."""

    def read(self) -> DataFrame:
        """Read all messages currently in the log."""

    def read_stream(self) -> DataFrame:
        """Stream the log from its earliest message."""


@dataclass(frozen=True)
class FileLog:
    """A Parquet-backed log for archives, replays and deployments without a broker.

    An archived topic keeps its original partitions and offsets. Messages published here derive
    theirs from file metadata: each file is a partition and the row index is the offset, which makes
    positions unique without any coordination between writers.
    """

    spark: SparkSession
    path: str
    max_files_per_batch: int | None = None

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages."""
        self._as_written.append(messages)

    def publish_stream(self, messages: DataFrame) -> Sink:
        """Build a streaming sink that appends each message exactly once."""
        return self._as_written.append_stream(messages)

    def read(self) -> DataFrame:
        """Read all messages currently in the log."""
        if not Location(self.spark, self.path).exists():
            return create_empty_df(self.spark, self._as_read.schema)
        reader = self.spark.read.schema(self._as_read.schema).option(
            "recursiveFileLookup", True
        )
        return self._positioned(reader.parquet(self.path))

    def read_stream(self) -> DataFrame:
        """Stream the log from its earliest file."""
        return self._positioned(self._as_read.read_stream(self.max_files_per_batch))

    @property
    def _as_written(self) -> LakeTable:
        return LakeTable(
            self.spark, self.path, f"key BINARY, value BINARY, {_HEADERS_SCHEMA}", ()
        )

    @property
    def _as_read(self) -> LakeTable:
        return LakeTable(
            self.spark, self.path, f"{schemas.MESSAGE_SCHEMA}, {_HEADERS_SCHEMA}", ()
        )

    @staticmethod
    def _positioned(df: DataFrame) -> DataFrame:
        return df.select(
            coalesce("log_partition", xxhash64("_metadata.file_name")).alias(
                "log_partition"
            ),
            coalesce("log_offset", "_metadata.row_index").alias("log_offset"),
            coalesce("appended_at", "_metadata.file_modification_time").alias(
                "appended_at"
            ),
            *_PUBLISHED_COLUMNS,
        )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka topic. The `spark-sql-kafka-0-10` package must be on the classpath.

    Delivery is at least once. `client_options`, such as security settings, apply to both the
    producer and the consumer and use Kafka's own property names.
    """

    spark: SparkSession
    bootstrap_servers: str
    topic: str = DEFAULT_TOPIC
    max_messages_per_batch: int | None = None
    # A hot user's partition can hold a third of the topic, so split large offset ranges over tasks.
    max_messages_per_task: int = 1_000_000
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def producer_options(self) -> dict[str, str]:
        """Return the writer options: wait for all in-sync replicas, and retry three times."""
        return {
            **self._connection,
            "topic": self.topic,
            "kafka.acks": "all",
            "kafka.retries": "3",
        }

    def consumer_options(self) -> dict[str, str]:
        """Return the reader options. A checkpoint takes precedence over the earliest offset."""
        options = {
            **self._connection,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxRecordsPerPartition": str(self.max_messages_per_task),
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages."""
        writer = messages.select(*_PUBLISHED_COLUMNS).write
        writer.format("kafka").options(**self.producer_options()).save()

    def publish_stream(self, messages: DataFrame) -> Sink:
        """Build a streaming sink that appends messages."""
        writer = messages.select(*_PUBLISHED_COLUMNS).writeStream
        return Sink(writer.format("kafka").options(**self.producer_options()))

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        reader = self.spark.read.format("kafka")
        return from_kafka_records(reader.options(**self.consumer_options()).load())

    def read_stream(self) -> DataFrame:
        """Stream the topic from its earliest offset."""
        reader = self.spark.readStream.format("kafka")
        return from_kafka_records(reader.options(**self.consumer_options()).load())

    @property
    def _connection(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.bootstrap_servers, **self.client_options}
        return {f"kafka.{name}": value for name, value in settings.items()}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message log schema."""
    return records.select(
        col("partition").cast("long").alias("log_partition"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("appended_at"),
        *_PUBLISHED_COLUMNS,
    )


def open_log(
    spark: SparkSession, uri: str, batch_size: int | None = None
) -> MessageLog:
    """Open `kafka://HOST:PORT[,HOST:PORT][/TOPIC]` as a topic and any other URI as a file log.

    `batch_size` limits the number of Kafka messages, or of files, in each micro-batch.
    """
    if not uri.startswith("kafka://"):
        return FileLog(spark, uri, batch_size)
    servers, _, topic = uri.removeprefix("kafka://").partition("/")
    return KafkaLog(spark, servers, topic or DEFAULT_TOPIC, batch_size)
