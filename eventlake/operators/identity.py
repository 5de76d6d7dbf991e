"""Identity resolution: group user ids into households based on shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from eventlake.functions.columns import is_non_empty, all_not_null, sum_or_zero
from eventlake.operators.attributes import get_attribute
from eventlake.operators.components import connected_components
from eventlake.operators.joins import salted_lookup
from eventlake.schemas import ANONYMOUS_USER_ID
from eventlake.sources.workspace import materialize


def resolve_households(events: DataFrame, device_key: str = "device_id") -> DataFrame:
    """Group users transitively linked by shared devices, using the smallest user id as group id.

    The anonymous user id is excluded because it would connect unrelated users. A device's owner is
    its smallest user id, and its other users are linked only to the owner, so a public terminal
    with n users produces O(n) edges rather than O(n^2).
    """
    identified_events = events.filter(
        is_non_empty("user_id") & (col("user_id") != ANONYMOUS_USER_ID)
    )
    device = nullif(get_attribute(device_key), lit("")).alias("device")
    user_devices = materialize(identified_events.select("user_id", device).distinct())

    users_with_device = user_devices.filter(all_not_null("device"))
    devices = users_with_device.groupBy("device").agg(
        F.min("user_id").alias("owner"), count("*").alias("users")
    )
    shared_devices = devices.filter(col("users") > 1)
    edges = salted_lookup(
        users_with_device,
        shared_devices,
        ["device"],
        spread_by=["user_id"],
        how="inner",
    )
    labels = connected_components(edges.select("user_id", "owner").toDF("a", "b"))

    device_counts = devices.groupBy(col("owner").alias("user_id")).agg(
        count("*").alias("devices")
    )
    members = materialize(
        user_devices.select("user_id")
        .distinct()
        .join(device_counts, "user_id", "left")
        .join(labels.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("component", coalesce("component", "user_id"))
    )
    households = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("group_users"),
        sum_or_zero("devices").alias("group_devices"),
    )
    user_households = salted_lookup(
        members, households, ["component"], spread_by=["user_id"]
    )
    return user_households.drop("component", "devices")
