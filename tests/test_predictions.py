"""Tests of holdout accuracy against independently computed baselines."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice, pairwise

import pytest

from edgeloom.jobs import predictions
from edgeloom.models.links import LinkPredictor
from edgeloom.models.next_state import predict_next_states
from edgeloom.sources.store import TableStore
from edgeloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_by_id,
    load_course_catalog,
    frame,
    make_graph,
    random_edges,
    run_sql,
)


def most_common_value(values):
    return min((-count, value) for value, count in Counter(values).items())[1]


def read_reported_hits(spark, output_dir):
    return collect_by_id(
        TableStore(spark, output_dir).read("accuracy").select("method", "hits")
    )


def test_next_state_prediction_is_on_par_with_baseline(spark, tables, tmp_path):
    sql = "SELECT DISTINCT visit_id, seen_at, step_id, state_id FROM visit_steps"
    steps = sorted(step for step in run_sql(tables, sql)[1] if None not in step)
    train_transitions = defaultdict(list)
    test_transitions = set()
    for (visit_id, _, step_id, src), (next_visit_id, next_seen_at, _, dst) in pairwise(
        steps
    ):
        if visit_id == next_visit_id and next_seen_at < datetime(2026, 1, 22):
            train_transitions[src].append(dst)
        elif visit_id == next_visit_id:
            test_transitions.add((step_id, src, dst))
    baseline_hits = sum(
        most_common_value(train_transitions.get(src, [src])) == dst
        for _, src, dst in test_transitions
    )

    rows = predictions.next_state_prediction(spark, tables, str(tmp_path)).collect()
    model_hits = sum(row.predicted == row.dst for row in rows)
    assert sorted(row[:3] for row in rows) == sorted(test_transitions)
    assert all(row.predicted is not None for row in rows)
    assert model_hits >= baseline_hits - 0.02 * len(test_transitions)
    assert read_reported_hits(spark, tmp_path) == {
        "model": model_hits,
        "baseline": baseline_hits,
    }


def test_predictions_override_most_common_state_only_with_enough_evidence(spark):
    train_rows = [("door", "hall", "till")] * 30 + [("till", "hall", "door")] * 20
    train_rows += [("bar", "hall", "bar")] * 2
    test_rows = [
        (1, "door", "hall"),
        (2, "till", "hall"),
        (3, "bar", "hall"),
        (4, None, "roof"),
    ]
    test_rows += [(5, None, "Hall ")]
    result_df = predict_next_states(
        frame(spark, train_rows, "previous STRING, src STRING, dst STRING"),
        frame(spark, test_rows, "step_id INT, previous STRING, src STRING"),
    )
    predicted = collect_by_id(result_df.select("step_id", "predicted"))
    assert predicted == {1: "till", 2: "door", 3: "till", 4: "roof", 5: "till"}


def test_department_inference_beats_baseline_without_label_leakage(
    spark, tables, tmp_path
):
    depts = dict(run_sql(tables, "SELECT node, dept FROM courses")[1])
    train_labels = {
        node: dept for node, dept in depts.items() if dept is not None and node % 5
    }
    neighbours = defaultdict(set)
    for src, dst in load_course_catalog(tables)[1]:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    baseline_hits = sum(
        most_common_value(
            [train_labels[n] for n in neighbours[node] if n in train_labels]
            or train_labels.values()
        )
        == dept
        for node, dept in depts.items()
        if node not in train_labels
    )

    rows = collect_by_id(predictions.department_inference(spark, tables, str(tmp_path)))
    model_hits = sum(dept == predicted for dept, predicted in rows.values())
    assert rows.keys() == depts.keys() - train_labels.keys()
    assert {predicted for _, predicted in rows.values()} <= set(train_labels.values())
    assert model_hits > baseline_hits
    assert read_reported_hits(spark, tmp_path) == {
        "model": model_hits,
        "baseline": baseline_hits,
    }

    mask_exprs = ("node", "if(node % 5 = 0, NULL, dept) AS dept")
    read_table(spark, tables, "courses").selectExpr(
        *mask_exprs
    ).createOrReplaceTempView("courses")
    read_table(spark, tables, "prereqs").createOrReplaceTempView("prereqs")
    masked_predictions = collect_by_id(
        predictions.department_inference(spark, None, str(tmp_path)).drop("dept")
    )
    assert masked_predictions == {
        node: predicted for node, (_, predicted) in rows.items()
    }


def test_prerequisite_suggestions_beat_popularity_baseline(spark, tables, tmp_path):
    ids, edges = load_course_catalog(tables)
    valid_edges = {(src, dst) for src, dst in edges if src != dst}
    sql = "SELECT from_node, to_node, min(recorded_at) < '2025-10-01' FROM prereqs GROUP BY ALL"
    is_before_cutoff = {
        row[:2]: row[2] for row in run_sql(tables, sql)[1] if row[:2] in valid_edges
    }
    train_edges = {pair for pair in is_before_cutoff if is_before_cutoff[pair]}
    test_edges = {pair for pair in is_before_cutoff if is_before_cutoff[pair] is False}
    out_degrees = Counter(src for src, _ in train_edges)
    ranking = sorted(ids, key=lambda node: (-out_degrees[node], node))
    baseline_edges = {
        (src, dst)
        for dst in ids
        for src in islice(
            (s for s in ranking if s != dst and (s, dst) not in train_edges), 5
        )
    }

    rows = sorted(
        predictions.prerequisite_suggestion(spark, tables, str(tmp_path)).collect()
    )
    suggested_edges = {(row.prereq_id, row.class_id) for row in rows}
    assert [row[:2] for row in rows] == [
        (i, n) for i in sorted(ids) for n in range(1, 6)
    ]
    assert all(
        a.score >= b.score for a, b in pairwise(rows) if a.class_id == b.class_id
    )
    assert len(suggested_edges) == len(rows)
    assert not suggested_edges & (train_edges | {(node, node) for node in ids})
    hits = {
        "model": len(suggested_edges & test_edges),
        "baseline": len(baseline_edges & test_edges),
    }
    assert hits["model"] >= 1.1 * hits["baseline"]
    assert read_reported_hits(spark, tmp_path) == hits


@pytest.mark.usefixtures("as_if_large")
def test_candidate_pruning_preserves_top_suggestions(spark):
    ids = range(40)
    edges = {(a, b) for a, b in random_edges(12, 40, 110, hub_share=0.25) if a != b}
    model = LinkPredictor(make_graph(spark, sorted(edges), ids), limit=3)
    out_degrees = Counter(src for src, _ in edges)

    def score_edge(src, dst):
        popularity = out_degrees[src] / len(ids)
        successors = [vertex for vertex in ids if (src, vertex) in edges]
        rates = [
            model.rates["upstream"] for vertex in successors if (vertex, dst) in edges
        ]
        rates += [
            model.rates["alongside"] for vertex in successors if (dst, vertex) in edges
        ]
        return 1 - (1 - popularity) * (1 - max(rates, default=0))

    expected = []
    for dst in ids:
        candidates = [
            (-score_edge(src, dst), src)
            for src in ids
            if src != dst and (src, dst) not in edges
        ]
        expected += [
            (src, dst, -neg_score, rank)
            for rank, (neg_score, src) in enumerate(sorted(candidates)[:3], 1)
        ]
    assert_same_rows(
        model.suggest().select("src", "dst", "score", "position").collect(), expected
    )
