"""Probability that a session reaches a goal from each event type, as an absorbing Markov chain.

An event type's probability is the weighted mean of its successors' probabilities, which gives one
linear equation per type. Every session ends, so the system has a unique solution. It is solved on
DataFrames throughout:

1. States with a single successor are bypassed, which halves every chain and loop of them per pass.
2. Each cycle then propagates the residual through the transitions a few times using joins, and
   combines the results to minimize the residual (restarted GMRES). Sessions loop among the common
   types, so fixed-point iteration would take a hundred steps where this takes about twenty.

Only the inner products of those few vectors are collected, regardless of the number of types.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from eventlake.functions.columns import sum_or_zero
from eventlake.functions.times import to_micros
from eventlake.operators.joins import find_hot_keys, lookup_with_hot_keys, salted_lookup
from eventlake.operators.journeys import SESSION_GAP, pair_consecutive_events
from eventlake.sources.workspace import materialize, materialize_counted

_STEPS_PER_CYCLE = 10


class ConvergenceError(RuntimeError):
    """The solver did not converge within the allowed number of cycles."""


def compute_reach_probability(
    events: DataFrame,
    goal: str = "purchase",
    tolerance: float = 1e-14,
    max_cycles: int = 200,
) -> DataFrame:
    """Return each type's `events` count and `probability` of reaching the goal in the session."""
    successor = when(col("gap_micros") <= to_micros(SESSION_GAP), col("to_type"))
    transitions = materialize(
        pair_consecutive_events(events)
        .groupBy(col("from_type").alias("state"), successor.alias("target"))
        .agg(F.sum("steps").alias("weight"))
    )
    type_counts = transitions.groupBy("state").agg(F.sum("weight").alias("events"))
    result = type_counts.join(
        solve_absorption_probabilities(transitions, goal, tolerance, max_cycles),
        "state",
    )
    return result.withColumnRenamed("state", "event_type")


def solve_absorption_probabilities(
    transitions: DataFrame, goal: str, tolerance: float, max_cycles: int
) -> DataFrame:
    """Return the `probability` of reaching the goal from each `state`; exactly 0 if unreachable.

    `transitions` holds the `weight` from each `state` to a `target`; a null target ends the session.
    Every equation holds to within `tolerance`, or `ConvergenceError` is raised after `max_cycles`.
    """
    edges, edge_count = _collapse_chains(
        _normalize_transitions(transitions.filter(col("state") != goal))
    )
    hot_keys = find_hot_keys(
        edges.groupBy("target").count(), "target", "count", edge_count
    )
    initial_columns = {
        "chance": lit(0.0),
        "residual_0": (col("state") == goal).cast("double"),
    }
    states = materialize(
        transitions.select("state").distinct().withColumns(initial_columns)
    )
    edges = edges.union(states.select("state", "state", lit(0.0)))
    for _ in range(max_cycles):
        for step in range(_STEPS_PER_CYCLE):
            states = _propagate_residual(states, edges, hot_keys, step)
        states = _combine_residuals(materialize(states))
        if states.filter(F.abs("residual_0") > tolerance).isEmpty():
            probability = least(greatest("chance", lit(0.0)), lit(1.0))
            return states.select("state", probability.alias("probability"))
    raise ConvergenceError(
        f"residuals above {tolerance} are left after {max_cycles} cycles"
    )


def _normalize_transitions(transitions: DataFrame) -> DataFrame:
    """Normalize outgoing weights per state, dropping self-loops as they do not affect the result."""
    outgoing = transitions.filter(~equal_null("state", "target"))
    totals = outgoing.groupBy("state").agg(F.sum("weight").alias("all"))
    with_totals = salted_lookup(outgoing, totals, ["state"], spread_by=["target"])
    return with_totals.select(
        "state", "target", (col("weight") / col("all")).alias("weight")
    )


def _collapse_chains(edges: DataFrame) -> tuple[DataFrame, int]:
    """Redirect edges that enter a single-successor state to its successor, until none remain."""
    while True:
        edges, edge_count = materialize_counted(edges)
        has_target = isnotnull("target")
        chain_states = edges.groupBy(col("state").alias("passage")).agg(
            count("target").alias("successors"),
            F.max("target").alias("beyond"),
            F.sum(when(has_target, col("weight"))).alias("passing"),
            sum_or_zero(when(~has_target, col("weight"))).alias("ending"),
        )
        chain_states = chain_states.filter("successors = 1").withColumnRenamed(
            "passage", "target"
        )
        if edges.join(chain_states, "target", "left_semi").isEmpty():
            return edges.filter(has_target), edge_count
        redirected = salted_lookup(
            edges, chain_states, ["target"], spread_by=["state"]
        ).selectExpr(
            "state",
            "stack(2, nvl(beyond, target), weight * nvl(passing, 1), NULL, weight * ending)"
            " AS (target, weight)",
        )
        grouped = redirected.filter("weight > 0").groupBy("state", "target")
        edges = _normalize_transitions(
            materialize(grouped.agg(F.sum("weight").alias("weight")))
        )


def _propagate_residual(
    states: DataFrame, edges: DataFrame, hot_keys: DataFrame | None, step: int
) -> DataFrame:
    """Add the next residual column: the weighted mean of the current one over a state's successors.

    A zero-weight self-loop carries each state's existing columns through the join, so `states` is
    read only once.
    """
    residual = col(f"residual_{step}")
    targets = states.withColumnRenamed("state", "target")
    joined = lookup_with_hot_keys(
        edges, targets, "target", hot_keys, ["state"], "inner"
    )
    is_self_loop = col("state") == col("target")
    state_columns = (
        F.max(when(is_self_loop, col(name))).alias(name) for name in states.columns[1:]
    )
    next_residual = F.sum(col("weight") * residual).alias(f"residual_{step + 1}")
    return joined.groupBy("state").agg(*state_columns, next_residual)


def _combine_residuals(states: DataFrame) -> DataFrame:
    """Add all residuals but the last to the solution, weighted to minimize the new residual."""
    *basis, last_residual = (
        col(f"residual_{step}") for step in range(_STEPS_PER_CYCLE + 1)
    )
    # Extra weight on r[i] shifts the residual by r[i+1] - r[i]. r[0] is exact at the goal, so its weight stays 1.
    deltas = [
        later - earlier
        for earlier, later in zip(basis[1:], [*basis[2:], last_residual])
    ]
    coefs = _solve_least_squares(states, deltas, -last_residual)
    probability = (
        col("chance")
        + sum(basis)
        + sum(coef * vector for coef, vector in zip(coefs, basis[1:]))
    )
    residual = last_residual + sum(coef * delta for coef, delta in zip(coefs, deltas))
    return states.select(
        "state", probability.alias("chance"), residual.alias("residual_0")
    )


def _solve_least_squares(
    df: DataFrame, columns: list[Column], target: Column
) -> list[float]:
    """Return the least-squares coefficients of `columns` for approximating `target`."""
    vectors = [*columns, target]
    pairs = list(combinations_with_replacement(range(len(vectors)), 2))
    inner_products = df.agg(
        *(sum_or_zero(vectors[i] * vectors[j]) for i, j in pairs)
    ).first()
    gram = np.zeros((len(vectors), len(vectors)))
    for (i, j), value in zip(pairs, inner_products):
        gram[i, j] = gram[j, i] = value
    scales = np.sqrt(gram.diagonal()[:-1])
    scales[scales == 0] = 1
    scaled_gram = gram[:-1, :-1] / np.outer(scales, scales)
    return (
        np.linalg.lstsq(scaled_gram, gram[:-1, -1] / scales, rcond=1e-14)[0] / scales
    ).tolist()
