"""USD conversion and campaign attribution for purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnan,
    isnull,
    lead,
    lit,
    max_by,
    nullif,
    sequence,
    struct,
    when,
)

from eventlake.functions.columns import is_non_empty, all_not_null
from eventlake.functions.times import HOUR, WEEK, shift_timestamp, utc_date
from eventlake.operators.attributes import get_attribute
from eventlake.operators.joins import salted_lookup
from eventlake.operators.journeys import forward_fill_marks
from eventlake.schemas import ANONYMOUS_USER_ID
from eventlake.sources.workspace import materialize


def with_campaign_channel(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add `campaign_channel` from the latest campaign record whose name exactly matches `campaign`.

    The lookup is materialized first, so Spark knows its size and broadcasts it only if it is small.
    `df` may be a streaming DataFrame.
    """
    latest_channel = max_by("channel", "campaign_id").alias("campaign_channel")
    by_name = campaigns.filter(is_non_empty("name")).groupBy(
        col("name").alias("campaign")
    )
    return df.join(materialize(by_name.agg(latest_channel)), "campaign", "left")


def with_amount_usd(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert `amount` to `amount_usd` using the exchange rate in effect at `event_time`.

    `currency` must match exactly. Only positive rates are used, and ties on `valid_from` go to the
    highest rate id. Rows with no rate in effect get null. Historical rates are exploded by day of
    validity, so each row is compared only with that day's rates. `df` may be a streaming DataFrame.
    """
    rate = col("usd_per_unit")
    valid_rates = rates.filter(
        is_non_empty("currency")
        & all_not_null("valid_from")
        & (rate > 0)
        & ~isnan(rate)
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("currency").orderBy("valid_from")
    )
    rate_intervals = materialize(
        valid_rates.groupBy("currency", "valid_from")
        .agg(max_by(rate, "rate_id").alias("rate"))
        .withColumn("valid_to", next_valid_from)
    )
    days = explode(sequence(utc_date("valid_from"), utc_date("valid_to")))
    past_rates = materialize(rate_intervals.withColumn("day", days)).alias("past")
    latest_rates = rate_intervals.filter(isnull("valid_to")).alias("latest")

    event_time = col("event_time")
    currency = col("rows.currency")
    in_effect = (col("day") == utc_date(event_time)) & (
        event_time < col("past.valid_to")
    )
    matches_past, matches_latest = (
        (currency == col(f"{alias}.currency"))
        & (event_time >= col(f"{alias}.valid_from"))
        for alias in ("past", "latest")
    )
    joined = (
        df.alias("rows")
        .join(past_rates, matches_past & in_effect, "left")
        .join(latest_rates, matches_latest, "left")
    )
    amount_usd = col("amount") * coalesce("past.rate", "latest.rate")
    return joined.select("rows.*", amount_usd.alias("amount_usd"))


def daily_campaign_revenue(
    events: DataFrame,
    campaigns: DataFrame,
    rates: DataFrame,
    lookback: timedelta = WEEK,
) -> DataFrame:
    """Compute daily revenue per campaign using per-user last-touch attribution within `lookback`.

    Any event with a `campaign` attribute is a touch; ties on time go to the name that sorts first.
    Purchases are deduplicated. Anonymous users and those without an id get no attribution.
    """
    is_purchase = col("event_type").eqNullSafe("purchase")
    is_known_user = is_non_empty("user_id") & (col("user_id") != ANONYMOUS_USER_ID)
    purchase_details = struct(
        "event_id", *(get_attribute(key).alias(key) for key in ("amount", "currency"))
    )
    relevant_events = events.filter(all_not_null("event_time")).select(
        "user_id",
        "event_time",
        when(is_known_user, nullif(get_attribute("campaign"), lit(""))).alias("touch"),
        when(is_purchase, purchase_details).alias("purchase"),
        when(is_purchase, get_attribute("amount", "DOUBLE")).alias("amount"),
    )
    relevant_events = materialize(
        relevant_events.filter(all_not_null("touch") | all_not_null("purchase"))
    )

    join_keys = ["user_id", "event_time"]
    touch = struct("event_time", F.min("touch").alias("campaign"))
    timeline = (
        relevant_events.filter(is_known_user)
        .groupBy(*join_keys)
        .agg(
            when(count("touch") > 0, touch).alias("mark"),
            (count("purchase") > 0).alias("wanted"),
        )
    )
    within_lookback = col("event_time") <= shift_timestamp("mark.event_time", lookback)
    last_touches = (
        forward_fill_marks(timeline, HOUR)
        .filter(within_lookback)
        .select(*join_keys, "mark.campaign")
    )
    purchases = (
        relevant_events.filter(all_not_null("purchase")).drop("touch").distinct()
    )
    attributed = salted_lookup(
        purchases, last_touches, join_keys, spread_by=["purchase"]
    )
    purchases_usd = with_amount_usd(
        attributed.withColumn("currency", col("purchase.currency")), rates
    )
    daily_revenue = purchases_usd.groupBy(
        utc_date("event_time").alias("date"), "campaign"
    ).agg(
        count("*").alias("purchases"),
        count_if(isnull("amount_usd")).alias("unpriced"),
        F.sum("amount_usd").alias("revenue_usd"),
    )
    enriched = with_campaign_channel(daily_revenue, campaigns)
    return enriched.select(
        *daily_revenue.columns[:2], "campaign_channel", *daily_revenue.columns[2:]
    )
