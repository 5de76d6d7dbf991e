"""Shared storage access for Python tasks, using URIs resolved by Spark.

Tasks have no JVM gateway, so they use Arrow's file systems: local and mounted directories, HDFS,
S3, GCS and Azure, with credentials from the executor environment.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_LOCAL_SCHEME = re.compile(r"^file:/*")
_HADOOP_S3_SCHEME = re.compile(r"^s3[an]://")


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and the path within it."""
    if _LOCAL_SCHEME.match(uri):
        return fs.LocalFileSystem(), _LOCAL_SCHEME.sub("/", uri)
    return fs.FileSystem.from_uri(
        quote(_HADOOP_S3_SCHEME.sub("s3://", uri), safe=":/@=")
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    store, path = resolve_uri(uri)
    return store.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, and rename the file to `uri` on success.

    Each attempt writes to a unique hidden file, so retried and speculative tasks are safe.
    """
    store, path = resolve_uri(uri)
    parent, _, name = path.rpartition("/")
    store.create_dir(parent)
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    store.move(temp_path, path)
