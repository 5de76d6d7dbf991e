"""Compare the operators for large and skewed data with simple reference implementations."""

import random
import statistics
from datetime import timedelta
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    length,
    spark_partition_id,
)

from eventlake.operators import (
    attributes,
    audience,
    estimates,
    journeys,
    log_audit,
    metrics,
)
from eventlake.operators.components import connected_components
from eventlake.operators.identity import resolve_households
from eventlake.operators.joins import (
    find_hot_keys,
    lookup_with_hot_keys,
    salted_lookup,
    split_off_hot_keys,
)
from eventlake.operators.medians import exact_median
from eventlake.operators.ordering import (
    with_greatest_before,
    with_position,
    with_total_before,
)
from eventlake.plans.statements import read_statements
from eventlake.sources.extracts import read_extract
from tests.building import (
    DAY_ONE,
    bronze,
    event,
    physical_plan,
    rows,
    count_rows_shuffled,
)
from tests.comparing import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which 90% of the rows have key 0."""
    return spark.range(5000).withColumn("key", expr("if(id % 10 = 0, id, 0)"))


def test_running_aggregates_span_partitions(spark):
    values = random.Random(1).choices(range(10_000), k=500)
    df = spark.createDataFrame(list(enumerate(values)), "id INT, value INT")
    running_max = rows(
        with_greatest_before(df, ["id"], "value", "greatest"), "id", "greatest"
    )
    assert running_max == list(enumerate([None, *accumulate(values[:-1], max)]))
    running_totals = rows(
        with_total_before(df, ["id"], "value", "total"), "id", "total"
    )
    assert running_totals == list(enumerate(accumulate(values[:-1], initial=0)))
    row_numbers = rows(with_position(df, [desc("id")], "position"), "id", "position")
    assert row_numbers == [(i, 500 - i) for i in range(500)]


@pytest.mark.parametrize(
    ("name", "audit"),
    [
        ("watermark_delay_loss", log_audit.loss_by_delay),
        ("future_event_impact", log_audit.clock_pushers),
    ],
)
def test_log_audits_are_independent_of_partitioning(spark, extracts, name, audit):
    result = audit(read_extract(spark, extracts, "topic_messages")).toArrow()
    assert_same_rows(result, run_sql(read_statements()[name], extracts))


@pytest.mark.parametrize("only_hot_keys", [False, True])
def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, skewed, request, only_hot_keys
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    counts_df = skewed.filter("key < 100").groupBy("key").count()
    if only_hot_keys:
        hot_keys = find_hot_keys(counts_df, "key", "count", total=5000)
        joined_df = lookup_with_hot_keys(
            skewed, counts_df, "key", hot_keys, spread_by=["id"]
        )
    else:
        joined_df = salted_lookup(skewed, counts_df, ["key"], spread_by=["id"])
    assert rows(joined_df) == rows(
        skewed.join(counts_df, "key", "left"), *joined_df.columns
    )
    partitions_df = joined_df.groupBy(spark_partition_id()).agg(
        count("count").alias("matches")
    )
    assert max(rows(partitions_df, "matches")) < (2500,)


def test_splits_hot_keys_from_cold_keys(skewed):
    hot_df, cold_df = split_off_hot_keys(skewed, "key")
    assert rows(hot_df.groupBy("key").count()) == [(0, 4501)]
    assert cold_df.count() == 499


def test_pairs_consecutive_events_of_hot_user_across_partitions(spark):
    rng = random.Random(2)
    samples = sorted((rng.randrange(0, 900, 10), rng.choice("ab")) for _ in range(300))
    events_df = bronze(
        spark,
        [
            event(DAY_ONE + timedelta(seconds=s), event_type)
            for s, event_type in samples
        ],
    )
    actual = rows(
        journeys.pair_consecutive_events(events_df).dropna(),
        "from_type",
        "to_type",
        "gap_micros",
        "steps",
    )
    expected = [
        (a, b, (end - start) * 10**6)
        for (start, a), (end, b) in zip(samples, samples[1:])
    ]
    assert [row[:3] for row in actual for _ in range(row[3])] == sorted(expected)


def test_cube_shuffles_frequent_event_types_as_one_row_per_user(spark):
    num_users = 2000
    events_df = spark.range(0, num_users * 5, 1, 4).selectExpr(
        "string(id div 5) AS user_id",
        "string(id % 5) AS event_type",
        "'web' AS source",
        "timestamp_seconds(id) AS event_time",
    )
    assert (
        count_rows_shuffled(spark, lambda: audience.dashboard_cube(events_df).collect())
        < 3 * num_users
    )


@pytest.mark.parametrize("frequent", [[], ["view"], ["view", "View", "", "null", None]])
def test_cube_is_exact_regardless_of_event_type_frequency(spark, frequent):
    rng = random.Random(4)
    times = [DAY_ONE, DAY_ONE + timedelta(days=1), None]
    event_types = [*frequent * 10, *(f"rare{i}" for i in range(40)), None]
    combinations = list(
        product(times, event_types, ["u1", "u2", "u3", "", None], ["web", "", None])
    )
    samples = rng.choices(combinations, k=1500)
    events_df = bronze(
        spark, [event(*fields, source=source) for *fields, source in samples * 2]
    )
    expected_df = events_df.cube("date", "source", "event_type").agg(
        grouping_id().alias("rolled_up"),
        count("*").alias("events"),
        count_distinct("user_id").alias("users"),
    )
    cube_df = audience.dashboard_cube(events_df)
    assert rows(cube_df) == rows(expected_df, *cube_df.columns)
    assert rows(audience.dashboard_cube(events_df.limit(0))) == []


def test_top_values_shuffles_users_only_for_top_ranked_values(spark):
    events_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "string(id) AS user_id", "map('page', string(id % 200)) AS metadata"
    )
    assert (
        count_rows_shuffled(spark, lambda: attributes.top_values(events_df).collect())
        < 4000
    )


@pytest.mark.parametrize("long_values", [0, 9])
def test_top_values_are_exact_and_broadcast_only_when_small(
    spark, request, long_values
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    # The traces and edge-case metadata entries are synthetic test data.
    traces = {f"trace{i}": "x" * 2**20 for i in range(long_values)}
    user_metadata = [
        *[("u1", {"page": "/", "": "", "lost": None})] * 2,
        *((user, {"page": "/"}) for user in ("", None)),
        *((None, {"page": page}) for page in ("a", "B", "", None)),
        *(("u2", metadata) for metadata in (None, {}, traces)),
    ]
    events_df = bronze(
        spark,
        [
            event(None, None, user, metadata=metadata)
            for user, metadata in user_metadata
        ],
    )
    top_df = attributes.top_values(events_df, size=3)
    assert rows(top_df) == [
        ("", 1, "", 2, 1),
        ("page", 1, "/", 4, 2),
        ("page", 2, "", 1, 0),
        ("page", 3, "B", 1, 0),
        *((name, 1, trace, 1, 1) for name, trace in traces.items()),
    ]
    assert rows(attributes.top_values(events_df.limit(0))) == []
    assert ("Broadcast" in physical_plan(top_df)) == (not long_values)


def test_exact_median(spark):
    rng = random.Random(3)
    groups = {size: rng.choices(range(-30, 30), k=size) for size in range(1, 40)}
    values = [(size, value) for size, group in groups.items() for value in group]
    df = spark.createDataFrame(values, "members INT, value BIGINT")
    expected = [(size, statistics.median(group)) for size, group in groups.items()]
    assert rows(exact_median(df, ["members"], "value", band=7)) == expected


def test_graph_contraction_finds_long_chain_and_large_star_components(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(200)]
    star = [("s", f"s{i}") for i in range(200)]
    edges_df = spark.createDataFrame(
        [*chain, *star, ("p", "p2"), ("x", "x")], "a STRING, b STRING"
    )
    labels = rows(connected_components(edges_df))
    assert len(labels) == 201 + 201 + 2
    assert all(node[0] == component[0] for node, component in labels)
    assert len({component for _, component in labels}) == 3


def test_households_match_reference_sql_on_larger_extract(spark, data_root):
    extract_dir = str(data_root / "sf0.1")
    groups = resolve_households(
        read_extract(spark, extract_dir, "bronze_events")
    ).toArrow()
    assert_same_rows(groups, run_sql(read_statements()["identity_groups"], extract_dir))


def test_saturated_sketches_are_accurate_bounded_and_ignore_duplicates(spark):
    events_df = spark.range(200_000).selectExpr(
        "string(id % 150000) AS user_id",
        "timestamp_seconds(id div 100000 * 86400) AS event_time",
    )
    sketches_df = estimates.daily_sketches(events_df)
    assert max(rows(sketches_df.select(length("users")))) < (140_000,)
    baseline, with_duplicates = (
        rows(estimates.active_users_from_sketches(df).drop("events"))
        for df in (
            sketches_df,
            estimates.daily_sketches(events_df.union(events_df).repartition(5)),
        )
    )
    assert baseline == with_duplicates
    exact_counts = [100_000, 100_000, 150_000, 150_000]
    assert [users for _, _, users in baseline] == pytest.approx(exact_counts, rel=0.03)


def test_detects_heavy_hitter_at_threshold_among_rare_users(spark):
    user_sql = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 201 = 0 THEN 'nearly' ELSE string(id) END"
    events_df = spark.range(100_000).select(expr(user_sql).alias("user_id"))
    assert rows(estimates.heavy_users(events_df)) == [("heavy", 500, 100_000)]


@pytest.mark.parametrize(
    ("extract", "report", "scans"),
    [
        ("index_documents", metrics.served_metrics, 1),
        ("bronze_events", journeys.daily_funnel, 1),
        ("bronze_events", audience.weekly_heatmap, 1),
        ("topic_messages", log_audit.partition_health, 1),
        ("bronze_events", estimates.heavy_users, 2),
    ],
)
def test_reports_avoid_redundant_source_scans(spark, data_root, extract, report, scans):
    source_df = read_extract(spark, str(data_root / "sf0.001"), extract)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    report(source_df.mapInArrow(count_rows, source_df.schema)).collect()
    assert rows_read.value == scans * source_df.count()
