"""Profile free-form event metadata and promote it to typed columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    row_number,
    trim,
    upper,
    when,
)

from eventlake.functions.columns import is_non_empty, sum_or_zero
from eventlake.functions.times import elapsed, utc_hour, utc_weekday
from eventlake.schemas import ANONYMOUS_USER_ID
from eventlake.sources.workspace import materialize

# Broadcast size limit for the top values, and the estimated per-row overhead excluding strings.
_MAX_BROADCAST_BYTES = 8 * 1024 * 1024
_ROW_BYTES = 64

# Ordered from narrowest to widest. A key's inferred type is the first to match all of its values.
_TYPE_PATTERNS = {
    "boolean": r"\A(?:true|false)\z",
    "integer": r"\A-?\d+\z",
    "decimal": r"\A-?\d+(?:\.\d+)?\z",
}

# Spark types that a key can be promoted to, with the pattern that values must match.
_PROMOTABLE_TYPE_PATTERNS = {
    "STRING": None,
    "BOOLEAN": _TYPE_PATTERNS["boolean"],
    "INT": r"\A\d{1,9}\z",
    "DOUBLE": _TYPE_PATTERNS["decimal"],
}

# Common event types, grouped by customer journey stage.
JOURNEY_STAGES = {
    "account": ("signup", "login", "logout"),
    "browsing": ("view", "scroll", "search", "click"),
    "buying": ("add_to_cart", "purchase"),
    "failure": ("error",),
}

ENRICHED_COLUMNS = (
    "channel STRING, stage STRING, signed_in BOOLEAN, weekday INT, hour_of_day INT, "
    "lag_seconds DOUBLE, section STRING, country STRING, amount DOUBLE, currency STRING, "
    "campaign STRING"
)


def profile_metadata_keys(events: DataFrame) -> DataFrame:
    """Profile each metadata key per event type and infer its data type."""
    value_stats = (
        _explode_metadata(events, "event_type", "event_time")
        .groupBy("event_type", "metadata_key", "metadata_value")
        .agg(
            count("*").alias("rows"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    value = col("metadata_value")
    inferred_type = when(count(value) == 0, "unknown")
    for type_name, pattern in _TYPE_PATTERNS.items():
        inferred_type = inferred_type.when(bool_and(value.rlike(pattern)), type_name)
    return value_stats.groupBy("event_type", "metadata_key").agg(
        F.sum("rows").alias("events"),
        F.sum(when(value.isNull(), col("rows")).otherwise(0)).alias("null_values"),
        count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        inferred_type.otherwise("string").alias("inferred_type"),
    )


def top_values(events: DataFrame, size: int = 10) -> DataFrame:
    """Return the most frequent values of every metadata key, with their distinct user counts.

    Ranking does not need user ids. A second pass shuffles them only for the top values, using a
    numeric surrogate key instead of the strings. There may be many keys and long values, so the size
    is checked first; if the top values are too large to broadcast, users are counted for all values.
    """
    entries = _explode_metadata(events, "user_id").filter(isnotnull("metadata_value"))
    user_count = count_distinct("user_id").alias("users")
    surrogate_key = monotonically_increasing_id()
    top_df = materialize(
        _rank_top_values(entries, size).withColumn("number", surrogate_key)
    )
    if _fits_broadcast(top_df):
        top_entries = entries.join(
            broadcast(top_df), ["metadata_key", "metadata_value"]
        )
        top_df = top_df.join(top_entries.groupBy("number").agg(user_count), "number")
    else:
        top_df = _rank_top_values(entries, size, user_count)
    return top_df.select(
        "metadata_key", "position", "metadata_value", "events", "users"
    )


def _rank_top_values(entries: DataFrame, size: int, *aggregations: Column) -> DataFrame:
    """Return each key's top `size` values by `events`, with their `position` and `aggregations`.

    Spark also applies the rank limit before the final shuffle, so each task emits at most
    `size` values even for a high-cardinality key.
    """
    value_counts = entries.groupBy("metadata_key", "metadata_value").agg(
        count("*").alias("events"), *aggregations
    )
    by_frequency = Window.partitionBy("metadata_key").orderBy(
        desc("events"), "metadata_value"
    )
    ranked = value_counts.withColumn("position", row_number().over(by_frequency))
    return ranked.filter(col("position") <= size)


def _fits_broadcast(df: DataFrame) -> bool:
    row_bytes = (
        octet_length("metadata_key") + octet_length("metadata_value") + _ROW_BYTES
    )
    return df.agg(sum_or_zero(row_bytes)).first()[0] <= _MAX_BROADCAST_BYTES


def get_attribute(key: str, spark_type: str = "STRING") -> Column:
    """Read a metadata value as STRING, BOOLEAN, DOUBLE or unsigned INT; null if missing or invalid."""
    if spark_type not in _PROMOTABLE_TYPE_PATTERNS:
        raise ValueError(
            f"a metadata key can become one of {list(_PROMOTABLE_TYPE_PATTERNS)}, not {spark_type}"
        )
    value = col("metadata")[key]
    pattern = _PROMOTABLE_TYPE_PATTERNS[spark_type]
    return when(value.rlike(pattern), value.cast(spark_type)) if pattern else value


def enrich(events: DataFrame) -> DataFrame:
    """Enrich decoded messages with derived columns that reports commonly use.

    Raw fields are left unchanged. Every column is derived from the row itself, so enriching a
    stream needs neither state nor a shuffle.
    """
    event_type = lower(trim("event_type"))
    stages = (
        when(event_type.isin(*types), stage) for stage, types in JOURNEY_STAGES.items()
    )
    page = get_attribute("page")
    return events.withColumns(
        {
            "channel": nullif(lower(trim("source")), lit("")),
            "stage": coalesce(*stages, when(event_type.isNotNull(), "other")),
            "signed_in": is_non_empty("user_id")
            & (col("user_id") != ANONYMOUS_USER_ID),
            "weekday": utc_weekday("event_time"),
            "hour_of_day": utc_hour("event_time"),
            "lag_seconds": elapsed("event_time", "appended_at"),
            "section": when(
                page.startswith("/"), regexp_extract(page, r"\A/[^/?#]*", 0)
            ),
            "country": _parse_letter_code("country", 2),
            "amount": get_attribute("amount", "DOUBLE"),
            "currency": _parse_letter_code("currency", 3),
            "campaign": nullif(get_attribute("campaign"), lit("")),
        }
    )


def _parse_letter_code(key: str, length: int) -> Column:
    code = trim(get_attribute(key))
    return when(code.rlike(rf"\A[A-Za-z]{{{length}}}\z"), upper(code))


def _explode_metadata(events: DataFrame, *columns: str) -> DataFrame:
    return events.select(
        *columns, explode("metadata").alias("metadata_key", "metadata_value")
    )
