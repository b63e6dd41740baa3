"""Prediction jobs. Each writes and logs model and baseline ``accuracy`` on held-out data."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.skew import salted_join
from edgeloom.markov.visits import extract_transitions
from edgeloom.models.attributes import NeighbourVoteClassifier
from edgeloom.models.links import LinkPredictor
from edgeloom.models.next_state import predict_next_states, with_previous_state
from edgeloom.models.scoring import accuracy_report
from edgeloom.operators.edge_lists import directed_pairs
from edgeloom.plans.concurrency import run_concurrently
from edgeloom.plans.workspace import materialize
from edgeloom.sources.store import TableStore
from edgeloom.sources.tables import Source, load_course_graph, read_table

_log = logging.getLogger(__name__)


def next_state_prediction(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: str = "2026-01-22",
) -> DataFrame:
    """Train on transitions that end before ``cutoff`` and predict the next state for later ones."""
    transitions = extract_transitions(read_table(spark, source, "visit_steps"))
    transitions = materialize(
        with_previous_state(transitions).drop("visit_id", "next_step_id")
    )
    is_training = _is_before("arrived_at", cutoff)
    predictions = materialize(
        predict_next_states(
            transitions.where(is_training), transitions.where(~is_training)
        )
    )
    report = accuracy_report(predictions, "predicted = dst", "baseline = dst")
    _publish_report(spark, "next_state_prediction", output, report)
    return predictions.select("step_id", "src", "dst", "predicted")


def department_inference(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Infer departments from the graph for unlabelled and held-out (``id % 5 = 0``) courses."""
    graph = load_course_graph(spark, source)
    is_target = F.expr("dept IS NULL OR id % 5 = 0")
    targets = graph.vertices.where(is_target).select("id", "dept")
    model = NeighbourVoteClassifier(
        graph, graph.vertices.where(~is_target).selectExpr("id", "dept AS value")
    )
    baseline = model.predict_baseline(targets).toDF("id", "baseline")
    predictions = materialize(
        targets.join(model.predict(targets), "id").join(baseline, "id")
    )
    report = accuracy_report(
        predictions.where("dept IS NOT NULL"), "predicted = dept", "baseline = dept"
    )
    _publish_report(spark, "department_inference", output, report)
    return predictions.selectExpr("id", "dept", "predicted AS predicted_dept")


def prerequisite_suggestion(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: str = "2025-10-01",
    limit: int = 5,
) -> DataFrame:
    """Suggest missing prerequisites from edges before ``cutoff``, and evaluate on later edges."""
    graph = load_course_graph(spark, source)
    is_training = _is_before("recorded_at", cutoff)
    model = LinkPredictor(graph.filter_edges(is_training), limit)

    def evaluate_baseline() -> DataFrame:
        test_pairs = directed_pairs(graph.filter_edges(~is_training), loops=False)
        test_pairs = materialize(
            test_pairs.join(model.known_pairs, ["src", "dst"], "anti")
        )
        return materialize(
            _flag_suggested_pairs(
                test_pairs, model.suggest_baseline(test_pairs), "by_baseline"
            )
        )

    suggestions, baseline_results = run_concurrently(
        spark, lambda: materialize(model.suggest()), evaluate_baseline
    )
    report = accuracy_report(
        _flag_suggested_pairs(baseline_results, suggestions, "by_model"),
        "by_model",
        "by_baseline",
    )
    _publish_report(spark, "prerequisite_suggestion", output, report)
    return suggestions.selectExpr(
        "dst AS class_id", "position", "src AS prereq_id", "score"
    )


def _flag_suggested_pairs(
    pairs: DataFrame, suggestions: DataFrame, name: str
) -> DataFrame:
    """Flag the materialized pairs that appear in ``suggestions``.

    Each vertex has few suggestions, so they are collected into one row before the join.
    """
    suggestions_by_dst = suggestions.groupBy("dst").agg(
        F.expr("collect_list(src) AS offered")
    )
    joined = salted_join(pairs, suggestions_by_dst, "dst", "left")
    return joined.selectExpr(*pairs.columns, f"array_contains(offered, src) AS {name}")


def _is_before(column: str, cutoff: str) -> Column:
    return F.expr(f"{column} < TIMESTAMP_NTZ '{datetime.fromisoformat(cutoff)}'")


def _publish_report(
    spark: SparkSession, job: str, output: str | None, report: DataFrame
) -> None:
    store = TableStore.for_job(spark, job, output)
    store.write("accuracy", report)
    for row in store.read("accuracy").collect():
        _log.info(
            "%s: the %s got %d of %d cases right", job, row.method, row.hits, row.cases
        )
