"""File system operations that the DataFrame API lacks, for any Hadoop-compatible store."""

from collections.abc import Sequence
from functools import lru_cache

from py4j.java_gateway import JavaClass, JVMView
from pyspark.sql import SparkSession


class Location:
    """A path together with the Hadoop file system that the session resolves it to."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = _path_class(spark._jvm)
        self._path = self._new_path(path)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._store.isFile(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._store.makeQualified(self._path).toString()

    def matches(self) -> list[str]:
        """Expand the path as a glob and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._store.globStatus(self._path) or ()
        ]

    def data_files(self) -> list[str]:
        """List the Parquet files that one write produced in this directory, as relative paths."""
        files, pending_dirs = [], [("", self._path)]
        while pending_dirs:
            prefix, directory = pending_dirs.pop()
            for status in self._store.listStatus(directory):
                name = (path := status.getPath()).getName()
                if "=" in name:
                    pending_dirs.append((f"{prefix}{name}/", path))
                elif name.endswith(".parquet"):
                    files.append(prefix + name)
        return files

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._store.mkdirs(self._path)

    def move_to(self, target: str) -> None:
        """Move the file or directory within the same file system."""
        destination = self._new_path(target)
        self._store.mkdirs(destination.getParent())
        if not self._store.rename(self._path, destination):
            raise OSError(f"could not move {self.uri()} to {target}")

    def move_content(self, names: Sequence[str], target: str) -> None:
        """Move the named entries of this directory to `target`, preserving their relative paths."""
        for parent in {name.rpartition("/")[0] for name in names}:
            self._store.mkdirs(self._new_path(f"{target}/{parent}"))
        for name in names:
            src = self._new_path(self._path, name)
            dst = self._new_path(f"{target}/{name}")
            if not self._store.rename(src, dst):
                raise OSError(f"could not move {name} from {self.uri()} to {target}")

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small binary file."""
        stream = self._store.create(self._path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


@lru_cache(maxsize=1)
def _path_class(jvm: JVMView) -> JavaClass:
    """Return Hadoop's `Path` class, cached because each name segment costs a JVM round trip."""
    return jvm.org.apache.hadoop.fs.Path
