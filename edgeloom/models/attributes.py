"""Infer a vertex attribute from the vertex's neighbourhood."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.grouping import majority_vote
from edgeloom.graph import Graph
from edgeloom.operators.edge_lists import symmetrize_edges, undirected_pairs
from edgeloom.operators.links import Links
from edgeloom.plans.workspace import materialize


class NeighbourVoteClassifier:
    """Predicts vertex labels from ``labels``, an ``(id, value)`` table without nulls.

    Predictions are ``(id, predicted)`` for the given ids. A vertex that receives no votes falls
    back to the most frequent known label.
    """

    def __init__(self, graph: Graph, labels: DataFrame) -> None:
        self._arcs = Links(
            materialize(symmetrize_edges(undirected_pairs(graph, loops=False)))
        )
        self._known = labels
        mode_row = (
            labels.groupBy("value").count().orderBy(F.desc("count"), "value").first()
        )
        self._fallback = mode_row.value if mode_row else None

    def predict(self, targets: DataFrame) -> DataFrame:
        """Predict by vote, weighting each voter by its agreement with its labelled neighbours.

        This gives very little weight to hubs with mixed neighbourhoods. In a second round,
        unlabelled vertices also vote with their initial prediction, weighted by its confidence.
        """
        agreement = (
            self._arcs.hubs.join_ends(self._arcs.frame, self._known, "value")
            .selectExpr(
                "src AS id", "src_value AS value", "src_value = dst_value AS agrees"
            )
            .union(self._known.selectExpr("id", "value", "NULL"))
        )
        vote_weight = F.expr("(count_if(agrees) + 1) / (count(agrees) + 2) AS trust")
        voters = materialize(agreement.groupBy("id", "value").agg(vote_weight))
        pseudo_labels = (
            self._vote(voters, "trust")
            .join(self._known, "id", "anti")
            .selectExpr("id", "winner AS value", "winner_votes / (votes + 1) AS trust")
        )
        return self._answers(targets, self._vote(voters.union(pseudo_labels), "trust"))

    def predict_baseline(self, targets: DataFrame) -> DataFrame:
        """Predict the most frequent label among each vertex's labelled neighbours."""
        return self._answers(targets, self._vote(self._known, "1"))

    def _vote(self, voters: DataFrame, weight: str) -> DataFrame:
        # Sum weights as integer thousandths so totals and tie-breaking don't depend on row order.
        votes = self._arcs.leaving(voters).selectExpr(
            "dst AS id", "value", f"{weight} AS weight"
        )
        result = majority_vote(
            votes, "id", "value", "ceil(weight * 1000)", self._arcs.hubs.at["dst"]
        )
        return result.withColumns(
            {name: F.col(name) / 1000 for name in ("winner_votes", "votes")}
        )

    def _answers(self, targets: DataFrame, vote_results: DataFrame) -> DataFrame:
        predicted = F.coalesce("winner", F.lit(self._fallback)).alias("predicted")
        return (
            targets.select("id")
            .join(vote_results, "id", "left")
            .select("id", predicted)
        )
