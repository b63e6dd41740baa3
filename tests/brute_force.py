"""Brute-force reference implementations that run on lists of ids and ``(src, dst)`` edges."""

from collections import Counter, defaultdict

import numpy as np


def distances(ids, edges):
    """Return ``{src: {dst: hops}}``; every vertex reaches itself in 0 hops."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    result = {}
    for start in ids:
        visited, frontier, hops = {}, {start}, 0
        while frontier:
            visited.update(dict.fromkeys(frontier, hops))
            frontier = {
                dst
                for vertex in frontier
                for dst in successors[vertex]
                if dst not in visited
            }
            hops += 1
        result[start] = visited
    return result


def weak_components(ids, edges):
    undirected_edges = [*edges, *((dst, src) for src, dst in edges)]
    return {
        vertex: min(reachable)
        for vertex, reachable in distances(ids, undirected_edges).items()
    }


def strong_components(ids, edges):
    reachable = distances(ids, edges)
    return {
        v: min(other for other in reachable[v] if v in reachable[other]) for v in ids
    }


def pagerank(ids, edges, reset_prob, tolerance):
    out_degree = Counter(src for src, _ in edges)
    ranks = Counter()
    deltas = dict.fromkeys(ids, reset_prob)
    while deltas:
        ranks.update(deltas)
        next_deltas = defaultdict(float)
        for src, dst in edges:
            if round(deltas.get(src, 0), 12) > tolerance:
                next_deltas[dst] += (1 - reset_prob) * deltas[src] / out_degree[src]
        deltas = next_deltas
    mean_rank = sum(ranks.values()) / len(ids)
    return {vertex: rank / mean_rank for vertex, rank in ranks.items()}


def communities(ids, edges, iterations):
    labels = {vertex: vertex for vertex in ids}
    for _ in range(iterations):
        neighbor_labels = defaultdict(Counter)
        for src, dst in edges:
            neighbor_labels[dst][labels[src]] += 1
            neighbor_labels[src][labels[dst]] += 1
        labels |= {
            v: min((-n, label) for label, n in counts.items())[1]
            for v, counts in neighbor_labels.items()
        }
    return labels


def matches(pattern, edges):
    """Return one ``{name: vertex id or edge index}`` binding per pattern match."""
    bindings = [{}]
    for a, edge, b in pattern:
        bindings = [
            {**binding, a: src, edge: edge_index, b: dst}
            for binding in bindings
            for edge_index, (src, dst) in enumerate(edges)
            if binding.get(a, src) == src and {**binding, a: src}.get(b, dst) == dst
        ]
    return bindings


def _build_transition_matrix(states, transitions):
    state_index = {state: index for index, state in enumerate(states)}
    matrix = np.zeros((len(states), len(states)))
    for src, dst, prob in transitions:
        if src in state_index and dst in state_index:
            matrix[state_index[src], state_index[dst]] += prob
    return matrix


def stationary_distribution(states, transitions):
    """Return ``{id: (class_id, probability)}`` by solving each closed class's balance equations."""
    reachable = distances(states, [edge[:2] for edge in transitions])
    closed_classes = {
        frozenset(reachable[s])
        for s in states
        if all(s in reachable[other] for other in reachable[s])
    }
    result = {}
    for members in map(sorted, closed_classes):
        equations = _build_transition_matrix(members, transitions).T - np.eye(
            len(members)
        )
        equations[0] = 1
        probs = np.linalg.solve(equations, np.eye(len(members))[0])
        result |= {
            s: (members[0], prob) for s, prob in zip(members, probs, strict=True)
        }
    return result


def exit_times(states, transitions, exits):
    """Return ``{id: (exit probability, expected steps)}`` by solving two linear systems."""
    reachable = distances(
        states, [edge[:2] for edge in transitions if edge[0] not in exits]
    )
    states_reaching_exit = [
        state for state in states if exits & reachable[state].keys()
    ]
    matrix = _build_transition_matrix(
        states_reaching_exit, [edge for edge in transitions if edge[0] not in exits]
    )
    system = np.eye(len(states_reaching_exit)) - matrix
    exit_probs = np.linalg.solve(
        system, [float(state in exits) for state in states_reaching_exit]
    )
    weighted_steps = np.linalg.solve(system, matrix @ exit_probs)
    solved = {
        s: (p, t / p)
        for s, p, t in zip(
            states_reaching_exit, exit_probs, weighted_steps, strict=True
        )
    }
    return {s: (1.0, 0.0) if s in exits else solved.get(s, (0.0, None)) for s in states}


def most_likely_paths(start, transitions):
    best_probs, improved = {start: 1.0}, True
    while improved:
        improved = False
        for src, dst, prob in transitions:
            if best_probs.get(src, 0) * prob > best_probs.get(dst, 0):
                best_probs[dst], improved = best_probs[src] * prob, True
    return best_probs


def time_in_states(states, transitions, starts, exits):
    """Return ``(start, state, visits, share)`` rows using the fundamental matrix.

    Only non-exit states that can reach an exit are included.
    """
    reachable = distances(
        states, [edge[:2] for edge in transitions if edge[0] not in exits]
    )
    transient_states = [
        state
        for state in states
        if state not in exits and exits & reachable[state].keys()
    ]
    visits = np.linalg.inv(
        np.eye(len(transient_states))
        - _build_transition_matrix(transient_states, transitions)
    )
    return [
        (start, state, row[index], row[index] / row.sum())
        for start, row in zip(transient_states, visits, strict=True)
        for index, state in enumerate(transient_states)
        if start in starts and state in reachable[start]
    ]


def betweenness(ids, edges):
    """Compute betweenness centrality by enumerating all shortest paths between each vertex pair."""
    successors = defaultdict(set)
    result = dict.fromkeys(ids, 0.0)
    for src, dst in edges:
        successors[src].add(dst)
    for start, hops in distances(ids, edges).items():
        paths = [(start,)]
        while paths := [
            (*p, v) for p in paths for v in successors[p[-1]] if hops[v] == len(p)
        ]:
            path_counts = Counter(path[-1] for path in paths)
            for path in paths:
                for vertex in path[1:-1]:
                    result[vertex] += 1 / path_counts[path[-1]]
    return result
