"""Exact quantiles and sampling, whatever the size of a group and the split of the files."""

import numpy as np
import pytest

from tillroll.functions.quantiles import exact_quantiles
from tillroll.operators.profiling import sample_rows


def test_quantiles_equal_numpy_for_ties_null_group_one_value_and_skew(spark):
    rng = np.random.default_rng(1)
    groups = {"skewed": rng.lognormal(3, 2, 20_000).round(2), "ties": np.repeat([1.0, 2.0, 9.0], 700),
              None: rng.normal(size=999), "one": np.array([5.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows + [("one", None), ("one", float("nan"))], "g string, v double")
    probs = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "high": 1.0}
    found = {r.g: r for r in exact_quantiles(df, "v", probs, by=["g"], buckets=16,
                                             with_count=True).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert found[g].n == len(values)
        assert [found[g][p] for p in probs] == pytest.approx(np.quantile(values, list(probs.values())))


def test_sample_does_not_depend_on_partitions(spark):
    rows = [(i % 700, "x") for i in range(1500)]
    draws = [sample_rows(spark.createDataFrame(rows, "a int, b string").repartition(n), 400).collect()
             for n in (1, 7)]
    assert draws[0] == draws[1] and len(draws[0]) == 400
    assert max(draws[0].count(r) for r in draws[0]) <= 3


def test_rows_are_dealt_out_before_equal_ones_are_counted(spark):
    rows = spark.range(1000).selectExpr("id % 700 as a", "string(id % 700) as b")
    plan = sample_rows(rows, 10)._jdf.queryExecution().executedPlan().toString()
    assert plan.rfind("Exchange hashpartitioning") > plan.rfind("HashAggregate") > 0
