"""General helpers for building column expressions."""

import json
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, isnotnull, lit, octet_length

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(or_, conditions)


def all_not_null(*names: str) -> Column:
    """Return whether all the named columns are non-null."""
    return all_of(isnotnull(name) for name in names)


def is_non_empty(column: ColumnOrName) -> Column:
    """Return whether a string or binary value is neither null nor empty. Never returns null."""
    return isnotnull(column) & (octet_length(column) > 0)


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def double_array(numbers: Iterable[float]) -> Column:
    """Build a constant array from one JSON string, far cheaper than one literal per element."""
    return from_json(
        lit(json.dumps([float(number) for number in numbers])), "ARRAY<DOUBLE>"
    )
