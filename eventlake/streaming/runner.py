"""Start, monitor and stop the queries of a streaming application."""

import threading
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.times import MILLISECOND
from eventlake.sources.lake import Lake
from eventlake.sources.message_log import MessageLog
from eventlake.sources.tables import Sink
from eventlake.streaming.progress import Checkpoint

NO_TRIGGER_DELAY = timedelta(0)
STATE_STORES = {
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "heap": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
}

_POLL_SECONDS = 0.5
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_session_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Output:
    """A streaming query definition, checkpointed in the lake under its name."""

    lake: Lake
    name: str
    sink: Sink
    # True if rows are emitted when their window closes, which requires no-data micro-batches.
    emits_on_close: bool = False
    # True if state is kept per window, so it does not grow with the number of users or events.
    small_state: bool = False
    settings: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class StateOptions:
    """State store configuration. An output's options are fixed when it first starts.

    State partitions are never coalesced, and each writes files in every micro-batch.
    """

    # For per-user or per-event state, which can outgrow the heap. The partition count defaults to
    # the session's shuffle partitions if set, and otherwise to one partition per core.
    store: str = "rocksdb"
    partitions: int | None = None
    # For per-window state. Add partitions for a multi-year backlog or millions of event types.
    window_store: str = "heap"
    window_partitions: int = 4


# Factory for an output that reads from a message log and writes to a lake.
Application = Callable[[MessageLog, Lake], Output]


def run(
    *outputs: Output,
    every: timedelta | None = None,
    state: StateOptions = StateOptions(),
) -> None:
    """Run outputs concurrently. If one fails, stop the others and raise its error.

    If `every` is set, trigger micro-batches at that interval until a query fails. Otherwise,
    process all available data and return; the next run resumes from the checkpoints.
    """
    with running(*outputs, every=every, state=state) as queries:
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(_POLL_SECONDS)
            ]


@contextmanager
def running(
    *outputs: Output,
    every: timedelta | None = None,
    state: StateOptions = StateOptions(),
) -> Iterator[list[StreamingQuery]]:
    """Start the outputs, yield their queries, and stop them all on exit.

    No query starts unless every target table is bound to its output's checkpoint.
    """
    for output in outputs:
        if output.sink.commits:
            Checkpoint(output.lake, output.name).claim(output.sink.commits)
    with ExitStack() as stack:
        queries = []
        for output in outputs:
            queries.append(_start(output, every, state))
            stack.callback(queries[-1].stop)
        yield queries


def _start(
    output: Output, every: timedelta | None, state: StateOptions
) -> StreamingQuery:
    checkpoint_path = output.lake.progress(output.name)
    writer = output.sink.writer.option("checkpointLocation", checkpoint_path)
    writer = writer.queryName(
        f"{output.name}_{zlib.crc32(checkpoint_path.encode()):08x}"
    )
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every // MILLISECOND} milliseconds")
    with _session_settings_lock, _override_settings(
        output.lake.spark, _build_query_settings(output, state)
    ):
        return writer.start()


def _build_query_settings(output: Output, state: StateOptions) -> dict[str, str]:
    """Build the Spark settings that a query inherits from the session at startup."""
    spark = output.lake.spark
    if output.small_state:
        store = state.window_store
        num_partitions = state.window_partitions
    else:
        default_partitions = (
            spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
            or spark.sparkContext.defaultParallelism
        )
        store = state.store
        num_partitions = state.partitions or default_partitions
    return {
        "spark.sql.streaming.stateStore.providerClass": STATE_STORES[store],
        _SHUFFLE_PARTITIONS_KEY: str(num_partitions),
        # Filter late events using the watermark from all previous batches. By default, Spark omits
        # the latest batch to support chained stateful operators, which no output here uses.
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        "spark.sql.streaming.noDataMicroBatches.enabled": str(
            output.emits_on_close
        ).lower(),
        **output.settings,
    }


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in settings.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield
