"""Motif finding: matching small patterns of edges.

A pattern is a list of ``(source, edge, destination)`` names, such as
``[("a", "ab", "b"), ("b", "bc", "c")]``. A repeated vertex name refers to the same vertex.
Different names may bind the same vertex or edge, so matches are walks, and parallel edges produce
separate matches.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import combinations, pairwise
from string import ascii_lowercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.records import build_struct_sql, prefix_columns_sql
from edgeloom.functions.skew import HotKeys, JoinSide, many_to_many_join, salted_join
from edgeloom.graph import Graph, GraphError
from edgeloom.plans.levels import union_all
from edgeloom.plans.sizing import fits_broadcast


class Term(NamedTuple):
    """One edge of a pattern."""

    src: str
    edge: str
    dst: str

    @property
    def ends(self) -> dict[str, str]:
        """Mapping from the term's vertex names to their edge endpoint columns."""
        return {self.src: "src", self.dst: "dst"}


def chain(num_vertices: int) -> list[Term]:
    """Return the pattern a -> b -> c ... through the given number of vertices."""
    return [Term(a, a + b, b) for a, b in pairwise(_vertex_aliases(num_vertices))]


def cycle(num_vertices: int) -> list[Term]:
    """Return the pattern a -> b -> ... -> a through the given number of vertices."""
    return [Term(a, a + b, b) for a, b in pairwise(_vertex_aliases(num_vertices) + "a")]


def find(
    graph: Graph,
    pattern: Iterable[tuple[str, str, str]],
    *,
    where: Mapping[str, Column | str] | None = None,
    distinct_vertices: bool = False,
) -> DataFrame:
    """Return one row per match, with one struct column per name in order of first appearance.

    ``where`` maps vertex names to conditions on their attributes; the search starts at the first
    of these, so a selective condition keeps every intermediate result small.
    ``distinct_vertices`` drops matches that bind two names to the same vertex.
    """
    terms = [Term(*term) for term in pattern]
    names = list(dict.fromkeys(name for term in terms for name in term))
    vertex_names = list(dict.fromkeys(name for term in terms for name in term.ends))
    _check_names(terms, vertex_names, where or {})

    matches = _MotifMatcher(graph, where or {}).run(terms)
    if distinct_vertices:
        for left, right in combinations(vertex_names, 2):
            matches = matches.where(f"{_key(left)} <> {_key(right)}")
    tables = {
        name: graph.vertices if name in vertex_names else graph.edge_rows
        for name in names
    }
    return matches.selectExpr(
        *[build_struct_sql(name, table.columns) for name, table in tables.items()]
    )


def flatten_matches(
    matches: DataFrame, names: Iterable[str], fields: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Select ``<name>_<field>`` columns in field order, followed by any extra SQL expressions."""
    names = list(names)
    columns = [
        f"`{name}`.`{field}` AS `{name}_{field}`" for field in fields for name in names
    ]
    return matches.selectExpr(*columns, *extra_exprs)


class _MotifMatcher:
    """Extends partial matches one vertex at a time.

    Each vertex is joined to the vertex table as soon as it is reached, which also drops dangling
    edges before they can fan out in later joins.
    """

    def __init__(self, graph: Graph, conditions: Mapping[str, Column | str]) -> None:
        self._graph = graph
        self._conditions = conditions
        self._copies = HotKeys(graph.edge_rows, "src", "dst", spread_by=())
        # Maps each bound vertex name to the edge column it was read from.
        self._bound: dict[str, str] = {}
        # Candidate (neighbour, term) pairs for steps that can expand from several neighbours.
        self._choices: list[tuple[str, Term]] = []

    def run(self, terms: Sequence[Term]) -> DataFrame:
        start = next(iter(self._conditions), terms[0].src)
        first_term = next(term for term in terms if start in term.ends)
        steps = _search_order(first_term, terms)
        self._choices = [
            choice
            for links in steps.values()
            if len(links) > 1
            for choice in links.items()
        ]
        matches, pending = self._rows(first_term), [
            term for term in terms if term != first_term
        ]
        for name in sorted(first_term.ends, key=lambda name: name != start):
            matches = self._bind(matches, name, first_term)

        for name, links in steps.items():
            closing_terms = [
                term for term in pending if term.ends.keys() <= self._bound.keys()
            ]
            matches = self._add_vertex(self._close(matches, closing_terms), name, links)
            pending = [
                term
                for term in pending
                if term not in (*closing_terms, *links.values())
            ]
        return self._close(matches, pending)

    def _add_vertex(
        self, matches: DataFrame, name: str, links: Mapping[str, Term]
    ) -> DataFrame:
        neighbour, term = next(iter(links.items()))
        if len(links) > 1:
            return self._bind(self._follow_narrowest(matches, links), name, term)
        if self._conditions or fits_broadcast(self._graph.edge_rows):
            return self._bind(
                self._follow(matches, neighbour, term, self._rows(term)), name, term
            )
        # With many matches, join the vertex to the edges first to save one shuffle of the matches.
        return self._follow(
            matches, neighbour, term, self._bind(self._rows(term), name, term)
        )

    def _follow_narrowest(
        self, matches: DataFrame, links: Mapping[str, Term]
    ) -> DataFrame:
        """Add the vertex shared by all ``links``, from the neighbour with the lowest fan-out.

        Choosing per match avoids enumerating every pair of a hub's edges in a triangle search.
        """
        fanouts = [_fanout_column(term) for term in links.values()]
        argmin_sql = (
            f"array_position(array({', '.join(fanouts)}), least({', '.join(fanouts)}))"
        )
        branches = []
        for position, (neighbour, term) in enumerate(links.items(), 1):
            branch_matches = matches.where(f"{argmin_sql} = {position}").drop(*fanouts)
            other_terms = [other for other in links.values() if other != term]
            extended = self._follow(branch_matches, neighbour, term, self._rows(term))
            branches.append(self._close(extended, other_terms))
        return union_all(branches)

    def _follow(
        self, matches: DataFrame, neighbour: str, term: Term, edges: DataFrame
    ) -> DataFrame:
        match_side = JoinSide(matches, self._hubs_at(neighbour), _keys(matches))
        edge_side = JoinSide(
            edges, self._graph.hubs.at[term.ends[neighbour]], _keys(edges)
        )
        return many_to_many_join(match_side, edge_side, _key(neighbour))

    def _close(self, matches: DataFrame, terms: Iterable[Term]) -> DataFrame:
        """Join edges whose endpoints are already bound.

        Both sides can be skewed on a vertex pair: partial matches when both vertices are hubs, and
        edges when many are parallel.
        """
        for term in terms:
            if term.src == term.dst:
                matches = self._follow(matches, term.src, term, self._rows(term))
            else:
                match_side = JoinSide(
                    matches, self._graph.hubs.anywhere, _keys(matches)
                )
                edge_side = JoinSide(self._rows(term), self._copies, [])
                matches = many_to_many_join(
                    match_side, edge_side, _key(term.src), _key(term.dst)
                )
        return matches

    def _bind(self, matches: DataFrame, name: str, term: Term) -> DataFrame:
        """Join a vertex's attributes and the fan-out counts that later steps compare."""
        self._bound[name] = term.ends[name]
        vertices = self._graph.vertices
        if name in self._conditions:
            vertices = vertices.where(self._conditions[name])
        key, hot_keys = _key(name), self._hubs_at(name)
        lookups = [
            vertices.selectExpr(
                f"id AS {key}", *prefix_columns_sql(name, vertices.columns)
            )
        ]
        lookups += [
            self._rows(choice)
            .groupBy(key)
            .agg(F.expr(f"count(1) AS {_fanout_column(choice)}"))
            for neighbour, choice in self._choices
            if neighbour == name
        ]
        if not fits_broadcast(vertices):
            # Join the lookups to each other first so that the matches are shuffled only once.
            lookups = [reduce(lambda left, right: left.join(right, key), lookups)]
        for lookup in lookups:
            matches = salted_join(
                matches, lookup, key, hot=hot_keys, spread_by=_keys(matches)
            )
        return matches

    def _hubs_at(self, name: str) -> HotKeys:
        """Return a bound vertex's hot keys, inherited from the edge column it was read from."""
        return self._graph.hubs.at[self._bound[name]]

    def _rows(self, term: Term) -> DataFrame:
        edges = self._graph.edge_rows
        if term.src == term.dst:
            edges = edges.where("src = dst")
        keys = [f"{endpoint} AS {_key(name)}" for name, endpoint in term.ends.items()]
        return edges.selectExpr(*keys, *prefix_columns_sql(term.edge, edges.columns))


def _search_order(
    first_term: Term, terms: Sequence[Term]
) -> dict[str, dict[str, Term]]:
    """Order the vertices not in ``first_term``, each with one term per already bound neighbour.

    Greedily picks the vertex with the most bound neighbours next.
    """
    steps: dict[str, dict[str, Term]] = {}
    unbound = {name for term in terms for name in term.ends} - first_term.ends.keys()
    while unbound:
        candidates: dict[str, dict[str, Term]] = {}
        for term in terms:
            for neighbour, name in ((term.src, term.dst), (term.dst, term.src)):
                if name in unbound and neighbour not in unbound:
                    candidates.setdefault(name, {}).setdefault(neighbour, term)
        if not candidates:
            raise GraphError("the pattern must be connected")
        name, links = max(candidates.items(), key=lambda entry: len(entry[1]))
        steps[name] = links
        unbound.remove(name)
    return steps


def _fanout_column(term: Term) -> str:
    return f"_fan_{term.edge}"


def _key(name: str) -> str:
    return f"_id_{name}"


def _keys(df: DataFrame) -> list[str]:
    return [column for column in df.columns if column.startswith(_key(""))]


def _vertex_aliases(count: int) -> str:
    if not 1 <= count <= len(ascii_lowercase):
        raise GraphError(f"a chain or cycle has 1 to {len(ascii_lowercase)} vertices")
    return ascii_lowercase[:count]


def _check_names(
    terms: Sequence[Term], vertex_names: Sequence[str], conditions: Iterable[str]
) -> None:
    names = [*vertex_names, *(term.edge for term in terms)]
    if not terms:
        raise GraphError("a pattern needs at least one edge")
    if not all(
        name.isascii() and name.isidentifier() and name[0] != "_" for name in names
    ):
        raise GraphError(
            f"names must be a letter, then letters, digits or underscores: {names}"
        )
    if len({name.lower() for name in names}) < len(names):
        raise GraphError(
            f"every vertex and edge needs its own name, whatever the case: {names}"
        )
    if unknown := set(conditions) - set(vertex_names):
        raise GraphError(f"the pattern has no vertices named {sorted(unknown)}")
