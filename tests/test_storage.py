"""Tests for scratch tables, the table store, job outputs and rerun behaviour."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from edgeloom.jobs import chains, connectivity, loading, visits
from edgeloom.plans.concurrency import run_concurrently
from edgeloom.plans.workspace import (
    RESULTS_SETTING,
    frees_intermediates,
    save,
    scratch_scope,
    shared_root,
)
from edgeloom.sources.store import TableStore, fingerprint_inputs
from edgeloom.sources.tables import load_course_graph
from tests.support import collect_by_id, collect_sorted_rows, write_tables


def to_local_path(path):
    return Path(urlparse(path).path)


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    outer_table = save(spark.range(3))
    with scratch_scope():
        (inner_table,) = run_concurrently(
            spark, lambda: save(spark.range(5), top="max(id)")
        )
        assert (inner_table.rows, inner_table.metrics) == (5, {"top": 4})
        assert to_local_path(inner_table.folder.path).is_relative_to(
            to_local_path(shared_root(spark))
        )
    assert not to_local_path(inner_table.folder.path).exists()
    assert outer_table.frame.count() == 3


def test_frees_intermediates_keeps_only_tables_referenced_by_result(spark):
    saved_tables = []

    @frees_intermediates
    def double_ids():
        saved_tables.append(save(spark.range(3)))
        saved_tables.append(save(saved_tables[0].frame.selectExpr("id * 2 AS id")))
        return saved_tables[1].frame.where("id > 0")

    assert collect_sorted_rows(double_ids()) == [(2,), (4,)]
    assert [to_local_path(table.folder.path).exists() for table in saved_tables] == [
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_shared_root_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_store_ignores_uncommitted_versions(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    assert not store.exists("numbers")
    store.write("numbers", spark.range(2))
    store.write("numbers", spark.range(3))
    (to_local_path(store.location("numbers")) / "_SUCCESS").unlink()
    assert store.read("numbers").count() == 2
    store.write("numbers", store.read("numbers").union(spark.range(2)))
    assert TableStore(spark, tmp_path).read("numbers").count() == 4


def test_stage_is_reused_only_when_input_fingerprint_matches(
    spark, tmp_path, tables, sample_tables
):
    store = TableStore(spark, tmp_path)
    old_fingerprint, new_fingerprint = (
        fingerprint_inputs(load_course_graph(spark, t).edge_rows)
        for t in (sample_tables, tables)
    )
    assert store.resume("stage", old_fingerprint, lambda: spark.range(1)).count() == 1
    assert store.resume("stage", old_fingerprint, lambda: spark.range(2)).count() == 1
    assert store.resume("stage", new_fingerprint, lambda: spark.range(3)).count() == 3


@pytest.mark.parametrize("job", [connectivity.course_connectivity_report])
def test_job_recomputes_when_input_is_rewritten_with_same_size(spark, tmp_path, job):
    file_sizes = set()
    for dst in (2, 4):
        tables = write_tables(tmp_path, courses=[(1,), (2,), (4,)], prereqs=[(1, dst)])
        file_sizes.add((tmp_path / "prereqs.parquet").stat().st_size)
        labels = collect_by_id(
            job(spark, tables, f"{tmp_path}/out").select("id", "component")
        )
        assert labels == {1: 1, 2: 2, 4: 4} | {dst: 1}
    assert len(file_sizes) == 1


def test_fingerprint_is_empty_without_input_files(spark):
    assert fingerprint_inputs(spark.range(3)) == ""


def test_job_logs_default_output_location(spark, sample_tables, tmp_path, caplog):
    spark.conf.set(RESULTS_SETTING, str(tmp_path))
    try:
        with caplog.at_level("INFO", "edgeloom.sources.store"):
            loading.index_numeric_columns(spark, sample_tables)
    finally:
        spark.conf.unset(RESULTS_SETTING)
    (output_dir,) = tmp_path.iterdir()
    assert f"index_numeric_columns is stored in {output_dir}" in caplog.text
    assert f"stored effort_dictionary in {output_dir}/effort_dictionary" in caplog.text


@pytest.mark.parametrize(
    ("job", "table", "quarantine"),
    [
        (
            loading.load_prerequisite_files,
            "prerequisites",
            "rejected_prerequisite_lines",
        ),
        (loading.course_catalog_upsert, "courses", "rejected_course_lines"),
        (loading.prerequisite_edit_merge, "prerequisites", "rejected_edits"),
    ],
)
def test_load_jobs_are_idempotent(spark, tables, tmp_path, job, table, quarantine):
    store = TableStore(spark, tmp_path)
    job(spark, tables, store.folder)
    first_run_rows = collect_sorted_rows(store.read(table))
    job(spark, tables, store.folder)
    assert collect_sorted_rows(store.read(table)) == first_run_rows
    reasons = {row.reason for row in store.read(quarantine).collect()}
    assert len(reasons) >= 3
    assert None not in reasons


def test_connectivity_report_writes_output_tables(spark, tables, tmp_path):
    store = TableStore(spark, tmp_path)
    report = connectivity.course_connectivity_report(
        spark, tables, store.folder
    ).collect()
    component_sizes = {(row.component, row.component_size) for row in report}
    assert set(collect_sorted_rows(store.read("component_sizes"))) == component_sizes
    singleton_ids = {row.id for row in store.read("lone_courses").collect()}
    assert singleton_ids == {row.id for row in report if row.component_size == 1}
    vertex_ids = {row.id for row in store.read("vertices").collect()}
    assert vertex_ids == {row.id for row in report if not row.isolated}
    assert collect_sorted_rows(store.read("edges")) == collect_sorted_rows(
        load_course_graph(spark, tables).edges
    )


def test_markov_chain_analysis_writes_output_tables(spark, tables, tmp_path):
    store = TableStore(spark, tmp_path)
    cells = chains.markov_chain_analysis(spark, tables, store.folder).collect()
    index_by_state = dict(store.read("state_dictionary").collect())
    assert all(index_by_state[row.src] == row.i for row in cells)
    balanced_states = {row.src for row in cells if row.src_sums_to_one}
    assert (
        dict(store.read("unbalanced_states").collect()).keys()
        == index_by_state.keys() - balanced_states
    )
    assert {row.src == row.dst for row in store.read("self_loops").collect()} == {True}


def test_markov_fit_stores_chain_as_graph(spark, tables, tmp_path):
    transitions = visits.markov_fit(spark, tables, str(tmp_path)).collect()
    states = sorted(
        row.id for row in TableStore(spark, tmp_path).read("states").collect()
    )
    assert states == sorted(
        {state for row in transitions for state in (row.src, row.dst)}
    )
