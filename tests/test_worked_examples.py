"""Tests against hand-computed results for a small course catalog and a four-state queue."""

import numpy as np
import pytest

from edgeloom.markov import matrix
from edgeloom.operators import edge_lists, paths
from edgeloom.operators.indexing import index_vertices
from edgeloom.operators.longest_paths import longest_paths
from edgeloom.operators.messages import aggregate_messages
from edgeloom.operators.motifs import chain, cycle, find, flatten_matches
from tests.support import collect_by_id, make_graph, collect_sorted_rows

PREREQUISITES = {
    6: [2],
    7: [2, 3, 4],
    8: [3],
    9: [2],
    10: [2, 3],
    11: [1, 2, 3, 8, 13, 15, 16],
    12: [11],
    13: [17, 18],
    15: [16, 21],
    21: [22, 23, 24, 25],
    28: [27],
    29: [31],
}
ISOLATED_IDS = {5, 14, 19, 20, 26, 30}

# Queue states in descending order. The transition matrix rows and columns use the same order.
STATES = ["wait", "order", "leave", "get"]
QUEUE_TRANSITION_MATRIX = np.array(
    [[0.5, 0.3, 0.2, 0], [0, 0, 0.2, 0.8], [0.1, 0, 0.9, 0], [0.2, 0, 0.8, 0]]
)


@pytest.fixture
def catalog(spark):
    edges = [(src, dst) for dst, sources in PREREQUISITES.items() for src in sources]
    return make_graph(spark, edges, range(1, 32))


@pytest.fixture
def queue(spark):
    edges = [
        (STATES[i], STATES[j], QUEUE_TRANSITION_MATRIX[i, j])
        for i, j in np.argwhere(QUEUE_TRANSITION_MATRIX)
    ]
    return make_graph(spark, edges, attributes="weight DOUBLE")


def test_paths(catalog):
    (row,) = paths.bfs(catalog, "id = 3", "id = 12").collect()
    assert row.asDict(recursive=True) == {
        "from": {"id": 3},
        "e0": {"src": 3, "dst": 11},
        "v1": {"id": 11},
        "e1": {"src": 11, "dst": 12},
        "to": {"id": 12},
    }
    assert collect_by_id(longest_paths(catalog))[12] == (False, 4, 11)


def test_motifs(catalog):
    assert [find(catalog, cycle(size)).count() for size in (2, 3)] == [0, 0]
    assert [find(catalog, chain(size)).count() for size in range(2, 7)] == [
        26,
        16,
        9,
        4,
        0,
    ]
    matches_df = flatten_matches(
        find(catalog, chain(5)).where("e.id = 12"), "abcde", ["id"]
    )
    assert collect_sorted_rows(matches_df) == [
        (start_id, 21, 15, 11, 12) for start_id in range(22, 26)
    ]


def test_queue_weights(queue):
    self_loops = collect_sorted_rows(edge_lists.self_loops(queue.edges))
    assert self_loops == [("leave", "leave", 0.9), ("wait", "wait", 0.5)]
    weight_sums_df = aggregate_messages(
        queue, "sum(msg) AS output", to_src="edge.weight"
    )
    assert collect_by_id(weight_sums_df) == pytest.approx(dict.fromkeys(STATES, 1.0))
    assert all(row.is_stochastic for row in matrix.check_stochastic(queue).collect())
    assert edge_lists.undirected_pairs(queue).count() == 8


def test_elementwise_square_differs_from_matrix_square(queue):
    state_index_df = index_vertices(queue.vertices)
    assert collect_by_id(state_index_df) == {
        state: index for index, state in enumerate(STATES)
    }

    def to_dense(df):
        result = np.zeros((4, 4))
        for row in matrix.with_indexes(df, state_index_df, queue.hubs).collect():
            result[row.i, row.j] = row.value
        return result

    cells_df = matrix.build_weight_cells(queue)
    assert to_dense(matrix.elementwise_power(cells_df, 2))[0] == pytest.approx(
        [0.25, 0.09, 0.04, 0]
    )
    assert to_dense(matrix.matrix_powers(cells_df, [2]))[0] == pytest.approx(
        [0.27, 0.15, 0.34, 0.24]
    )
    assert to_dense(matrix.matrix_powers(cells_df, [7])) == pytest.approx(
        np.linalg.matrix_power(QUEUE_TRANSITION_MATRIX, 7)
    )
