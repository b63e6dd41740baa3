"""Streaming views over readings ``(step_id, visit_id, state_id, seen_at)``.

Both jobs must retain every reading indefinitely. They use stored tables instead of one state store
value per visit, so a visit of any length can be distributed across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.skew import salted_join
from edgeloom.markov.visits import extract_transitions, filter_valid_readings
from edgeloom.plans.workspace import materialize, save
from edgeloom.streaming.live import MergeOnReadTable, StreamingView


class StreamingTransitionCounts(StreamingView):
    """Maintains transition counts ``(src, dst, moves)`` for each pair of consecutive states.

    For the part of each visit affected by a batch, the previous transitions are retracted and the
    recomputed ones are added. A late reading between two others replaces one transition with two.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        steps_schema = (
            "visit_id BIGINT, step_id BIGINT, state_id STRING, seen_at TIMESTAMP_NTZ"
        )
        self._steps = MergeOnReadTable(
            spark, f"{folder}/steps", steps_schema, key="visit_id"
        )
        counts_schema = "src STRING, dst STRING, moves BIGINT"
        self._counts = MergeOnReadTable(
            spark, f"{folder}/counts", counts_schema, self._merge
        )

    def read(self) -> DataFrame:
        return self._counts.read()

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_steps = self._steps.add(batch_id, filter_valid_readings(batch_df))
        prior_steps = materialize(
            self._affected_steps(self._steps.near(new_steps, batch_id), new_steps)
        )
        additions = extract_transitions(prior_steps.unionByName(new_steps)).selectExpr(
            "src", "dst", "1 AS moves"
        )
        retractions = extract_transitions(prior_steps).selectExpr(
            "src", "dst", "-1 AS moves"
        )
        self._counts.add(batch_id, self._merge(additions.union(retractions)))

    @staticmethod
    def _affected_steps(prior_steps: DataFrame, new_steps: DataFrame) -> DataFrame:
        """Return each visit's stored steps at or after its earliest new step, plus the one before."""
        affected_visits = new_steps.groupBy("visit_id").agg(
            F.expr("min(seen_at) AS since")
        )
        return (
            salted_join(prior_steps, affected_visits, "visit_id")
            .groupBy("visit_id", F.expr("if(seen_at >= since, step_id, NULL)"))
            .agg(F.expr("max(struct(seen_at, step_id, state_id)) AS step"))
            .select("visit_id", "step.*")
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("src", "dst")
            .agg(F.expr("sum(moves) AS moves"))
            .where("moves <> 0")
        )


class StreamingOccupancy(StreamingView):
    """Maintains ``(seen_on, state_id, venue_id, readings, visits)`` per date and known state.

    Each reading produces two fact rows for its state and date: one for its step and one for its
    visit. Facts are deduplicated against earlier batches, so only new ones increment the counts.
    """

    def __init__(self, states: DataFrame, folder: str) -> None:
        super().__init__(folder)
        self._venues = states.selectExpr("id AS state_id", "venue_id")
        facts_schema = "seen_on DATE, state_id STRING, is_step BOOLEAN, who BIGINT"
        self._facts = MergeOnReadTable(
            states.sparkSession, f"{folder}/facts", facts_schema
        )
        days_schema = "seen_on DATE, state_id STRING, venue_id BIGINT, readings BIGINT, visits BIGINT"
        self._days = MergeOnReadTable(
            states.sparkSession, f"{folder}/days", days_schema, self._merge
        )

    def read(self) -> DataFrame:
        return self._days.read()

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        facts = batch_df.selectExpr(
            "CAST(seen_at AS DATE) AS seen_on",
            "state_id",
            "stack(2, true, step_id, false, visit_id) AS (is_step, who)",
        )
        date_bounds = {"first": "string(min(seen_on))", "last": "string(max(seen_on))"}
        facts = save(facts.dropna().distinct(), **date_bounds)
        min_date, max_date = (
            F.lit(facts.metrics[bound]).cast("date") for bound in date_bounds
        )
        prior_facts = self._facts.read(before=batch_id).where(
            F.col("seen_on").between(min_date, max_date)
        )
        new_facts = self._facts.add(
            batch_id, facts.frame.join(prior_facts, prior_facts.columns, "anti")
        )
        counts = new_facts.groupBy("seen_on", "state_id").agg(
            F.expr("count_if(is_step) AS readings"),
            F.expr("count_if(NOT is_step) AS visits"),
        )
        self._days.add(batch_id, counts.join(self._venues, "state_id"))

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy("seen_on", "state_id", "venue_id").agg(
            F.expr("sum(readings) AS readings"), F.expr("sum(visits) AS visits")
        )
