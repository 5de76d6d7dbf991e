"""Deterministic identifiers that are stable across task retries and batch replays."""

from pyspark.sql import Column
from pyspark.sql.functions import array, regexp_replace, sha2, to_json


def hash_columns(*columns: Column) -> Column:
    """Return a SHA-256 hex digest of the columns. Null, "" and "null" all hash differently."""
    return sha2(to_json(array(*(column.cast("string") for column in columns))), 256)


def deterministic_uuid(*columns: Column) -> Column:
    """Build a version-4 UUID whose pseudo-random bits are a hash of the given columns.

    `uuid()` generates new values on batch replay, so a consumer could see one event under two ids.
    """
    pattern = r"\A(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(hash_columns(*columns), pattern, "$1-$2-4$3-a$4-$5")
