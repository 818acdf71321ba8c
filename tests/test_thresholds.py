"""Tests for the computational cost of threshold selection."""

from pyspark.sql import functions as F

from entitylink.operators import evaluation
from tests.comparing import collect_rows


def test_each_score_is_computed_once(spark, monkeypatch):
    optimized_plans = []

    def materialize_spy(df, materialize=evaluation.materialize):
        optimized_plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(evaluation, "materialize", materialize_spy)
    score_col = F.expr("levenshtein(repeat('a', int(id)), '') / 4 AS score")
    best_thresholds_df = evaluation.find_best_thresholds(
        spark.range(5).select(score_col, F.lit(1).alias("pair_count")), [1]
    )
    assert collect_rows(best_thresholds_df.select("threshold", "pairs_taken")) == [
        (0.5, 3)
    ]
    assert optimized_plans[0].count("levenshtein") == 1
