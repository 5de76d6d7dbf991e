"""Helpers for running this library's Python code on Spark executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from eventlake.sources.filesystem import Location
from eventlake.sources.workspace import new_scratch_path

Arrays = Iterator[pa.Array]
Batches = Iterator[pa.RecordBatch]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()
_distribution_lock = Lock()


def map_batches(
    df: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply the library function `work` to the Arrow record batches of each partition."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(partial(_run_with_memory_cleanup, work), schema)


def map_values(
    spark: SparkSession,
    column: Column,
    work: Callable[[Arrays], Arrays],
    return_type: str,
) -> Column:
    """Apply the library function `work` to a column as a scalar Arrow UDF."""

    def map_arrays(arrays: Arrays) -> Arrays:
        return _run_with_memory_cleanup(work, arrays)

    distribute_library(spark)
    return arrow_udf(map_arrays, return_type)(column)


def filter_rows(
    df: DataFrame, column: Column, predicate: Callable[[Arrays], Arrays]
) -> DataFrame:
    """Filter rows with a library function that returns one boolean per value of `column`.

    Only `column` is sent to Python, so the other columns may have any name and type.
    """
    return df.filter(map_values(df.sparkSession, column, predicate, "BOOLEAN"))


def distribute_library(spark: SparkSession) -> None:
    """Ship the library to executors once per SparkContext, so it need not be installed there."""
    with _distribution_lock:
        if spark.sparkContext in _contexts_with_library:
            return
        package_dir = Path(__file__).parent
        # A package imported from an archive was already distributed through `--py-files`.
        if package_dir.is_dir():
            archive = Location(
                spark, f"{new_scratch_path(spark, package_dir.name)}.zip"
            )
            archive.write_bytes(_zip_package(package_dir))
            spark.sparkContext.addPyFile(archive.uri())
        _contexts_with_library.add(spark.sparkContext)


def _run_with_memory_cleanup(
    work: Callable[[Iterator], Iterator], batches: Iterator
) -> Iterator:
    """Run `work` with Arrow on NumPy's allocator, then free unused memory as workers are reused."""
    pa.set_memory_pool(pa.system_memory_pool())
    yield from work(batches)
    pa.system_memory_pool().release_unused()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
