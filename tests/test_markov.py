"""Compare long-run Markov chain results with dense linear algebra reference solutions."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest

from edgeloom.jobs import chains, shared_sql
from edgeloom.markov import long_run, visits
from edgeloom.plans.workspace import materialize
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_id,
    frame,
    sort_rows,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

CELLS_SCHEMA = "src BIGINT, dst BIGINT, value DOUBLE"


def normalised(weights):
    row_sums = Counter()
    for (src, _), weight in weights.items():
        row_sums[src] += weight
    return [
        (src, dst, weight / row_sums[src]) for (src, dst), weight in weights.items()
    ]


def queue(size):
    """Return transition weights for a slowly mixing birth-death chain."""
    rng = random.Random(1)
    pairs = [
        (src, dst)
        for src in range(size)
        for dst in (src - 1, src, src + 1)
        if 0 <= dst < size
    ]
    return {pair: rng.uniform(1, 2) for pair in pairs}


def make_dense_chain(size):
    """Return weights for a fully connected chain, in which no state is cheap to eliminate."""
    rng = random.Random(2)
    return {(src, dst): rng.uniform(1, 2) for src in range(size) for dst in range(size)}


def make_block_diagonal_weights(*sizes):
    """Build a block-diagonal weight matrix; each block sums eight random cycles over its states."""
    rng = np.random.default_rng(4)
    weights = np.zeros((sum(sizes), sum(sizes)))
    offset = 0
    for size in sizes:
        for _ in range(8):
            cycle = offset + rng.permutation(size)
            weights[cycle, np.roll(cycle, 1)] += 0.125
        offset += size
    return weights


def write_chain(table_dir, weights, exits=()):
    states = [
        (f"{n:05}", None, None, "exit" if n in exits else None)
        for n in range(len(weights))
    ]
    edges = [
        (f"{src:05}", f"{dst:05}", weights[src, dst])
        for src, dst in np.argwhere(weights)
    ]
    return write_tables(table_dir, chain_states=states, chain_edges=edges)


def mapping_to_rows(mapping):
    return [(key, *values) for key, values in mapping.items()]


@pytest.fixture(scope="module")
def venues(tables):
    """Return the state-to-stage mapping and the transition matrix entries."""
    ctes = (
        shared_sql.CHAIN_GRAPH,
        shared_sql.WEIGHT_MATRIX,
        shared_sql.PROBABILITY_MATRIX,
    )
    _, transitions = run_sql(tables, shared_sql.build_query(*ctes, "SELECT * FROM p"))
    return dict(run_sql(tables, "SELECT id, stage FROM chain_states")[1]), transitions


def test_stationary_job(spark, tables, venues):
    stages, transitions = venues
    expected = brute_force.stationary_distribution(list(stages), transitions)
    assert_same_rows(
        chains.markov_stationary(spark, tables).collect(), mapping_to_rows(expected)
    )


def test_exit_times_job(spark, tables, venues):
    stages, transitions = venues
    exits = {state for state, stage in stages.items() if stage == "exit"}
    expected = brute_force.exit_times(list(stages), transitions, exits)
    assert_same_rows(
        chains.markov_exit_times(spark, tables).collect(), mapping_to_rows(expected)
    )


def test_time_in_state_job(spark, tables, venues):
    stages, transitions = venues
    starts, exits = (
        {s for s in stages if stages[s] == stage} for stage in ("entry", "exit")
    )
    expected = brute_force.time_in_states(list(stages), transitions, starts, exits)
    assert_same_rows(chains.markov_time_in_state(spark, tables).collect(), expected)


def test_most_likely_path_job(spark, tables, venues):
    stages, transitions = venues
    path_probs = {
        s: brute_force.most_likely_paths(s, transitions)
        for s, stage in stages.items()
        if stage == "entry"
    }
    rows = chains.markov_most_likely_path(spark, tables).collect()
    expected = [
        (start, s, p)
        for start in path_probs
        for s, p in path_probs[start].items()
        if s != start
    ]
    assert_same_rows([row[:3] for row in rows], expected)

    transition_probs = {(src, dst): value for src, dst, value in transitions}
    predecessors = {(row.start_id, row.id): row.predecessor for row in rows}
    for start, state, probability, _ in rows:
        product, visited = 1.0, set()
        while state != start:
            assert state not in visited
            visited.add(state)
            product *= transition_probs[predecessors[start, state], state]
            state = predecessors[start, state]
        assert product == pytest.approx(probability)


@pytest.mark.parametrize(
    "weights", [queue(16), make_dense_chain(7)], ids=["thin", "tangled"]
)
def test_stationary_distribution_for_class_over_dense_limit(spark, weights):
    periodic_weights = dict.fromkeys(
        [(100, 101), (101, 102), (102, 100), (200, 100), (200, 0)], 1
    )
    transitions = normalised(weights | periodic_weights)
    expected = brute_force.stationary_distribution(
        sorted({entry[0] for entry in transitions}), transitions
    )
    result = long_run.stationary_distribution(
        frame(spark, transitions, CELLS_SCHEMA), max_dense_states=6
    )
    assert_same_rows(result.collect(), mapping_to_rows(expected))


@pytest.mark.parametrize(
    "weights",
    [
        queue(16) | {(15, -1): 1},
        make_dense_chain(7) | {(state, -1): 20 + state for state in range(7)},
    ],
    ids=["thin", "tangled"],
)
def test_exit_times_for_class_over_dense_limit(spark, weights):
    extra_weights = dict.fromkeys(
        [(0, 100), (100, 101), (101, 100), (200, 3), (200, 100), (-1, 200)], 1
    )
    transitions = normalised(weights | extra_weights)
    ids = sorted({entry[0] for entry in transitions})
    states_df = frame(spark, [(state,) for state in ids], "id BIGINT")
    result = long_run.exit_times(
        states_df,
        frame(spark, transitions, CELLS_SCHEMA),
        "id = -1",
        max_dense_states=6,
    )
    assert_same_rows(
        result.collect(),
        mapping_to_rows(brute_force.exit_times(ids, transitions, {-1})),
    )


@pytest.mark.parametrize(
    "weights", [queue(10), make_dense_chain(7)], ids=["thin", "tangled"]
)
def test_time_in_states_for_class_over_dense_limit(spark, weights):
    extra_weights = dict.fromkeys(
        [(6, 50), (50, -1), (0, 100), (100, 100), (200, 3), (-1, 200)], 1
    )
    transitions = normalised(weights | extra_weights)
    ids = sorted({entry[0] for entry in transitions})
    states_df = frame(spark, zip(ids), "id BIGINT")
    transitions_df = frame(spark, transitions, CELLS_SCHEMA)
    result = long_run.time_in_states(
        states_df, transitions_df, "true", "id = -1", max_dense_states=6
    )
    assert_same_rows(
        result.collect(), brute_force.time_in_states(ids, transitions, ids, {-1})
    )


@pytest.mark.parametrize("size", [500, 501], ids=["one task", "tiles"])
def test_stationary_distribution_is_accurate_for_weakly_coupled_blocks(
    spark, tmp_path, size
):
    """Cycles in a block carry equal flow, so probability scales with flow times outgoing weight."""
    weights = make_block_diagonal_weights(*[size] * 4)
    expected = []
    for offset, coupling in ((0, 1e-13), (2 * size, 0.01)):
        weights[offset, offset + size], weights[offset + size, offset] = (
            coupling,
            3 * coupling,
        )
        flow = np.repeat([3, 1], size) * weights[offset : offset + 2 * size].sum(axis=1)
        expected += list(flow / flow.sum())
    rows = sorted(
        chains.markov_stationary(spark, write_chain(tmp_path, weights)).collect()
    )
    assert [row.probability for row in rows] == pytest.approx(expected, rel=1e-9, abs=0)


@pytest.mark.parametrize("size", [999, 1_001], ids=["one task", "tiles"])
def test_rare_exit_from_highly_connected_class_matches_dense_solve(
    spark, tmp_path, size
):
    weights = np.pad(make_block_diagonal_weights(size), (0, 1))
    weights[0, size] = 1e-4
    # On average, the chain returns to state 0 10,000 times before exiting, `size` steps apart.
    # Solving only for the hitting times of state 0 keeps the dense system well-conditioned.
    hitting_times = np.linalg.solve(
        np.eye(size - 1) - weights[1:size, 1:size], np.ones(size - 1)
    )
    expected = [*(np.append(0, hitting_times) + 10_000 * size + 1), 0]
    actual = collect_by_id(
        chains.markov_exit_times(spark, write_chain(tmp_path, weights, exits=[size]))
    )
    exit_probs, exit_times = zip(
        *(actual[state] for state in sorted(actual)), strict=True
    )
    assert exit_probs == pytest.approx([1] * (size + 1), rel=1e-9)
    assert exit_times == pytest.approx(expected, rel=1e-9)


def test_nearly_closed_class_has_exit_probability_one(spark):
    transitions_df = frame(
        spark, [(1, 2, 1.0), (2, 1, 1.0), (2, 3, 1e-20), (3, 3, 1.0)], CELLS_SCHEMA
    )
    result = long_run.exit_times(spark.range(1, 4), transitions_df, "id = 3")
    assert_same_rows(result.collect(), [(1, 1.0, 2e20), (2, 1.0, 2e20), (3, 1.0, 0.0)])


@pytest.mark.usefixtures("as_if_large")
def test_extract_transitions_orders_skewed_visit_across_partitions(spark):
    rng = random.Random(3)
    start = datetime(2026, 1, 1)
    steps = [
        (
            max(0, rng.randrange(-150, 100)),
            start + timedelta(hours=rng.randrange(9)),
            n,
            f"s{n}",
        )
        for n in range(600)
    ]
    expected = [
        (prev[3], curr[3])
        for prev, curr in pairwise(sorted(steps))
        if prev[0] == curr[0]
    ]
    schema = "visit_id BIGINT, seen_at TIMESTAMP_NTZ, step_id BIGINT, state_id STRING"
    transitions_df = visits.extract_transitions(
        materialize(frame(spark, steps + steps[::7], schema))
    )
    assert "position" in get_executed_plan(transitions_df)
    assert collect_sorted_rows(transitions_df.select("src", "dst")) == sort_rows(
        expected
    )
