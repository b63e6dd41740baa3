"""State elimination on classes that are small enough for a dense matrix.

Each task processes many classes. Classes with the same matrix shape are stacked and solved as a
batch, so the first axis of each stacked array indexes the class.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgeloom.functions.arrow import encode_endpoints
from edgeloom.operators.piece_search import SubgraphBatch

_MAX_STACK_CELLS = 2_000_000


def leave_classes(jumps: pa.Table) -> pa.Table:
    """Collapse each class's transitions into direct ones to the first state reached outside it."""
    ids, src, dst = encode_endpoints(jumps)
    parts = []
    for states, p, t in _batch_class_matrices(jumps, src, dst):
        _eliminate_inner_states(p, t)
        cells = class_index, row, column = np.nonzero(p)
        parts.append(
            (states[class_index, row], states[class_index, column], p[cells], t[cells])
        )
    sources, targets, p, t = map(np.concatenate, zip(*parts, strict=True))
    return pa.table(
        {"src": ids.take(sources), "dst": ids.take(targets), "p": p, "t": t}
    )


def balance_classes(jumps: pa.Table) -> pa.Table:
    """Return a ``mass`` proportional to each state's stationary probability in its closed class."""
    ids, src, dst = encode_endpoints(jumps)
    mass = np.zeros(len(ids))
    for states, p, _ in _batch_class_matrices(jumps, src, dst):
        mass[states] = _solve_stationary_distribution(p)
    states, first_rows = np.unique(src, return_index=True)
    return pa.table(
        {
            "piece": jumps["piece"].take(first_rows),
            "id": ids.take(states),
            "mass": mass[states],
        }
    )


def visit_classes(jumps: pa.Table) -> pa.Table:
    """Return the expected ``visits`` to ``dst`` from ``src`` before exiting their shared class."""
    ids, src, dst = encode_endpoints(jumps)
    parts = []
    for states, p, _ in _batch_class_matrices(jumps, src, dst):
        num_inner = p.shape[1]
        visits = expected_visits(p[..., :num_inner], p[..., num_inner:].sum(axis=2))
        class_index, row, column = np.indices(visits.shape).reshape(3, -1)
        parts.append(
            (states[class_index, row], states[class_index, column], visits.ravel())
        )
    sources, targets, visits = map(np.concatenate, zip(*parts, strict=True))
    return pa.table(
        {"src": ids.take(sources), "dst": ids.take(targets), "visits": visits}
    )


def visit_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield expected visits, as ``mass``, from each start to each reachable state in its subgraph.

    Each transition has a probability ``value`` and an ``is_start`` flag for its source.
    ``src_end_p`` and ``dst_end_p`` are the probabilities that the walk terminates on the next step
    from the source and destination, respectively.
    """
    transitions = pa.Table.from_batches(batches)
    graph = SubgraphBatch(transitions)
    end_p = np.zeros(graph.size)
    is_start = np.zeros(graph.size, dtype=bool)
    end_p[graph.src], end_p[graph.dst] = (
        transitions["src_end_p"],
        transitions["dst_end_p"],
    )
    is_start[graph.src] = transitions["is_start"]
    src = np.append(graph.src, np.arange(graph.size))
    dst = np.append(graph.dst, np.full(graph.size, graph.size))
    probabilities = np.append(transitions["value"], end_p)
    jumps = pa.table(
        {"piece": graph.piece[src], "p": probabilities, "t": probabilities}
    )
    class_index, state_index = np.zeros((2, graph.size), dtype=np.int64)
    for states, p, _ in _batch_class_matrices(jumps, src, dst):
        inner_states = states[:, :-1]
        visits = expected_visits(p[..., :-1], p[..., -1])
        class_index[inner_states], state_index[inner_states] = np.indices(
            inner_states.shape
        )
        for reached in graph.search(
            inner_states[is_start[inner_states]], graph.src, graph.dst
        ):
            mass = visits[
                class_index[reached.origin],
                state_index[reached.origin],
                state_index[reached.vertex],
            ]
            columns = [
                graph.ids.take(reached.origin),
                graph.ids.take(reached.vertex),
                mass,
            ]
            yield pa.record_batch(columns, ["start_id", "id", "mass"])


def expected_visits(p: np.ndarray, exit_p: np.ndarray) -> np.ndarray:
    """Compute the fundamental matrix, the inverse of ``I - p``, without subtraction.

    ``exit_p`` is 1 minus each row sum of ``p``. Uses recursive block inversion: solve the first half
    of the states treating the second as exits, then solve the second half including all paths
    through the first.
    """
    if p.shape[-1] == 1:
        return 1 / exit_p[..., None]
    a = slice(p.shape[-1] // 2)
    b = slice(p.shape[-1] // 2, None)
    visits_a = expected_visits(p[..., a, a], exit_p[..., a] + p[..., a, b].sum(axis=-1))
    a_to_b = visits_a @ p[..., a, b]
    b_to_a = p[..., b, a] @ visits_a
    indirect_exit_p = (b_to_a @ exit_p[..., a, None])[..., 0]
    reduced_p = p[..., b, b] + p[..., b, a] @ a_to_b
    visits_b = expected_visits(reduced_p, exit_p[..., b] + indirect_exit_p)
    return np.block(
        [
            [visits_a + a_to_b @ visits_b @ b_to_a, a_to_b @ visits_b],
            [visits_b @ b_to_a, visits_b],
        ]
    )


def _eliminate_inner_states(p: np.ndarray, t: np.ndarray) -> None:
    """Remove transitions to inner states in place by forward elimination and back substitution."""
    num_inner = p.shape[1]
    for state in range(num_inner):
        out_p, out_t = p[:, state], t[:, state]
        self_loop_t = out_t[:, [state]]
        out_p[:, state] = out_t[:, state] = 0
        exit_p = out_p.sum(axis=1, keepdims=True)
        exit_p[exit_p == 0] = 1
        out_p /= exit_p
        out_t[:] = (out_t + self_loop_t * out_p) / exit_p
        _redirect_transitions(
            p, t, state, np.arange(state + 1, num_inner), first_column=state + 1
        )
    for state in reversed(range(num_inner)):
        _redirect_transitions(p, t, state, np.arange(state), first_column=num_inner)


def _redirect_transitions(
    p: np.ndarray, t: np.ndarray, via: int, rows: np.ndarray, first_column: int
) -> None:
    """Replace transitions from ``rows`` to ``via`` with direct transitions to its successors."""
    rows = rows[p[:, rows, via].any(axis=0)]
    in_p = p[:, rows, via, None]
    in_t = t[:, rows, via, None]
    out_p = p[:, via, None, first_column:]
    out_t = t[:, via, None, first_column:]
    p[:, rows, first_column:] += in_p * out_p
    t[:, rows, first_column:] += in_t * out_p + in_p * out_t
    p[:, rows, via] = t[:, rows, via] = 0


def _solve_stationary_distribution(p: np.ndarray) -> np.ndarray:
    """Eliminate all states but the first, then back-substitute to get stationary probabilities."""
    for state in range(p.shape[1] - 1, 0, -1):
        out_p = p[:, state, None, :state]
        rows = np.flatnonzero(p[:, :state, state].any(axis=0))
        p[:, rows, state] /= np.maximum(out_p.sum(axis=2), np.finfo(float).tiny)
        p[:, rows, :state] += p[:, rows, state, None] * out_p
    distribution = np.zeros(p.shape[:2])
    distribution[:, 0] = 1
    for state in range(1, p.shape[1]):
        distribution[:, state] = (distribution[:, :state] * p[:, :state, state]).sum(
            axis=1
        )
        distribution /= distribution.sum(axis=1, keepdims=True)
    return distribution


def _batch_class_matrices(
    jumps: pa.Table, src: np.ndarray, dst: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(states, p, t)`` for each batch of same-shaped classes, with inner states first."""
    class_ids = pc.index_in(
        jumps["piece"], value_set=pc.unique(jumps["piece"])
    ).to_numpy()
    states, inner_counts, widths, row, column = _build_class_layout(
        class_ids.astype(np.int64), src, dst
    )
    offsets = np.cumsum(widths) - widths
    values = np.stack([jumps["p"].to_numpy(), jumps["t"].to_numpy()])
    for shape in np.unique(np.column_stack([inner_counts, widths]), axis=0):
        matching_classes = np.flatnonzero(
            (inner_counts == shape[0]) & (widths == shape[1])
        )
        batch_size = max(1, _MAX_STACK_CELLS // shape.prod())
        for classes in np.split(
            matching_classes, range(batch_size, len(matching_classes), batch_size)
        ):
            in_batch = np.isin(class_ids, classes)
            stack = np.zeros((2, len(classes), *shape))
            stack[
                :,
                np.searchsorted(classes, class_ids[in_batch]),
                row[in_batch],
                column[in_batch],
            ] = values[:, in_batch]
            yield states[offsets[classes, None] + np.arange(shape[1])], stack[0], stack[
                1
            ]


def _build_class_layout(
    class_ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Map states and transitions to positions in each class's dense matrix.

    Return the states grouped by class (inner states first, then external destinations), the inner
    and total state counts per class, and the row and column index of each transition.
    """
    num_states = int(max(src.max(), dst.max())) + 1
    class_by_state = np.full(num_states, -1)
    class_by_state[src] = class_ids
    states = np.concatenate([src, dst])
    src_classes = np.tile(class_ids, 2)
    group_ids = 2 * src_classes + (class_by_state[states] != src_classes)
    unique_keys, positions = np.unique(
        group_ids * num_states + states, return_inverse=True
    )
    counts = np.bincount(
        unique_keys // num_states, minlength=2 * class_ids.max() + 2
    ).reshape(-1, 2)
    widths = counts.sum(axis=1)
    row, column = np.split(positions - (np.cumsum(widths) - widths)[src_classes], 2)
    return unique_keys % num_states, counts[:, 0], widths, row, column
