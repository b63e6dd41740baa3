"""Evaluate a model and its baseline on held-out data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy_report(cases: DataFrame, model_hit: str, baseline_hit: str) -> DataFrame:
    """Return ``(method, cases, hits, accuracy)``, given SQL predicates for correct predictions."""
    totals = cases.agg(
        F.expr("count(1) AS cases"),
        F.expr(f"count_if({model_hit}) AS model"),
        F.expr(f"count_if({baseline_hit}) AS baseline"),
    )
    return totals.unpivot("cases", ["model", "baseline"], "method", "hits").selectExpr(
        "method", "cases", "hits", "try_divide(hits, cases) AS accuracy"
    )
