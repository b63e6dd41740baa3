import re

import pytest
from pyspark.sql import functions as F

from edgeloom.functions.grouping import majority_vote, top_n_per_group
from edgeloom.functions.numbering import explode_range, with_row_number
from edgeloom.functions.skew import HotKeys, chain_join, salted_join
from edgeloom.jobs.patterns import motif_chain5
from edgeloom.operators.links import Links
from edgeloom.plans.levels import iterate_step, union_all
from edgeloom.plans.workspace import materialize
from tests.support import (
    collect_by_id,
    frame,
    make_graph,
    get_executed_plan,
    random_edges,
    collect_sorted_rows,
    spark_settings,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: 1/3 of rows have key -1, 1/6 have key -2 and 1/6 have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 6 = 1 THEN -2 WHEN id % 6 <> 2 THEN id END"
    return materialize(
        spark.range(3_000).selectExpr(f"{key_expr} AS key", "id AS payload")
    )


@pytest.fixture
def partners(spark):
    return spark.range(-1, 1_500).selectExpr("id AS key", "id * 2 AS value")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, partners, how):
    salted_df = salted_join(skewed, partners, "key", how)
    assert "_salt" in get_executed_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(partners, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_salting_distributes_hot_keys_and_replicates_only_matching_rows(
    skewed, partners
):
    hot_keys = HotKeys(skewed, "key")
    salt_counts = collect_by_id(
        skewed.select("key", hot_keys.salt_count("key").alias("n"))
        .where("n > 1")
        .distinct()
    )
    assert salt_counts.keys() == {-1, -2, None}
    salted_df, replicated_df, salt_cols = hot_keys.split(
        skewed, partners, ["key"], ["payload"]
    )
    assert (
        salted_df.groupBy("key", *salt_cols).count().agg(F.max("count")).first()[0]
        < 3_000 / 16
    )
    assert replicated_df.count() == partners.count() + salt_counts[-1] - 1


@pytest.mark.usefixtures("as_if_large")
def test_salting_distributes_duplicate_rows(spark, partners):
    duplicates_df = spark.range(3_200, numPartitions=32).selectExpr("-1L AS key")
    salted_df, _, salt_cols = HotKeys(duplicates_df, "key").split(
        duplicates_df, partners, ["key"], ["key"]
    )
    assert (
        salted_df.groupBy(*salt_cols).count().agg(F.max("count")).first()[0]
        <= 3_200 / 8
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_rejects_mismatched_key_types(skewed, partners):
    with pytest.raises(TypeError, match="same types"):
        salted_join(skewed, partners.selectExpr("int(key) AS key"), "key")


@pytest.mark.usefixtures("as_if_large")
def test_salted_motif_joins_preserve_column_pruning(spark, sample_tables):
    plan = get_executed_plan(motif_chain5(spark, sample_tables))
    assert "_salt" in plan
    read_schemas = set(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert read_schemas == {
        "from_node:bigint,to_node:bigint",
        "node:bigint,code:string",
    }


@pytest.mark.usefixtures("as_if_large")
def test_chain_join_handles_skew_on_either_or_both_sides(spark):
    left_df = spark.range(120).selectExpr(
        "id AS src", "if(id < 80, id % 2, id - 80) AS via"
    )
    right_df = spark.range(120).selectExpr(
        "if(id < 80, id % 2 + 1, id - 80) AS via", "id AS dst"
    )
    joined_df = chain_join(left_df, right_df)
    assert "_salt_1" in get_executed_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "via")
    )


@pytest.mark.usefixtures("as_if_large")
def test_iterations_in_one_plan_reuse_salted_edge_shuffle(spark):
    links = Links(
        materialize(make_graph(spark, random_edges(1, 50, 200, hub_share=0.3)).edges)
    )
    initial_df = spark.range(50).selectExpr("id", "1L AS walks")
    levels_df = union_all(
        iterate_step(lambda df: links.send(df, "sum(walks) AS walks"), initial_df, 4)
    )
    levels_df.collect()
    final_plan = get_executed_plan(levels_df).partition("== Initial Plan ==")[0]
    assert "_salt" in final_plan
    assert final_plan.count("FileScan") == 1
    assert final_plan.count("partial_sum") == 4


def test_broadcast_joins_are_not_salted(skewed, partners):
    assert "_salt" not in get_executed_plan(salted_join(skewed, partners, "key"))


def test_rows_are_numbered_across_partitions(spark, skewed):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_number(skewed, ["key", F.desc("payload")], "n", start=1)
    assert len(numbered_df.inputFiles()) > 1
    sorted_rows = numbered_df.orderBy("key", F.desc("payload")).collect()
    assert [row.n for row in sorted_rows] == list(range(1, 3_001))


def test_explode_range_emits_every_value_in_large_range(spark):
    ranges_df = frame(
        spark, [(5, 30_004), (7, 7), (None, None)], "first BIGINT, last BIGINT"
    )
    rows = explode_range(ranges_df, "first", "last", "n", longest=30_000).collect()
    assert sorted(row.n for row in rows) == sorted([*range(5, 30_005), 7])


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], [F.desc("payload")], 2)
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert collect_sorted_rows(top_df.where("key = -1")) == [
        (-1, 2994, 2),
        (-1, 2997, 1),
    ]


def test_majority_vote_breaks_ties_by_smallest_value(spark):
    votes = [(1, "b"), (1, "b"), (1, "a"), (1, "a"), (1, "A"), (1, None), (2, None)]
    result_df = majority_vote(
        frame(spark, votes, "id INT, choice STRING"), "id", "choice"
    )
    assert collect_sorted_rows(result_df) == [(1, "a", 2, 5, 3)]
