"""Monthly segments, repeat purchases and channels, on lines made up for the test."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from tillroll.operators import channels, customers, loyalty
from tillroll.operators.cleaning import clean_segmentation_lines
from tillroll.plans import loyalty as plans
from tillroll.plans import customers as customer_plans
from tillroll.sources.tables import invoice_lines

SCHEMA = ("invoice string, stock_code string, description string, quantity long, invoice_ts timestamp_ntz, "
          "price double, customer_id string, country string")


def made_up(spark, seed, customers=60, days=500):
    """Sales over ``days``; some customers buy often, some stop early."""
    rng = random.Random(seed)
    rows = []
    for c in range(customers):
        first, pace, stop = rng.randint(0, 300), rng.choice([5, 40, 150]), rng.choice([250, days, days])
        for k, day in enumerate(range(first, max(first + 1, stop), pace)):
            at = dt.datetime(2023, 1, 1) + dt.timedelta(days=day, hours=rng.randint(0, 23))
            rows += [(f"{c}-{k}", "1", "MUG", 1, at, rng.uniform(1, 50), str(c), "France")] * rng.randint(1, 2)
    return spark.createDataFrame(rows, SCHEMA)


def test_each_month_equals_a_fresh_count(spark):
    lines = made_up(spark, 1)
    # An invoice that goes on in a later month counts once.
    again = spark.createDataFrame(
        [("0-0", "1", "MUG", 2, dt.datetime(2024, 3, 31, 23, 59), 3.0, "0", "France")], SCHEMA)
    clean = clean_segmentation_lines(lines.unionByName(again))
    found = loyalty.monthly_rfm(clean).toPandas()
    months = sorted(found["month"].unique())
    assert len(months) == clean.select(loyalty.month_of("invoice_ts")).distinct().count()
    for month in (months[0], months[7], months[-1]):
        ends = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        fresh = customers.rfm(clean.where(f"invoice_ts < '{ends}'")).toPandas().set_index("customer_id").sort_index()
        mine = found[found["month"] == month].set_index("customer_id").sort_index()
        assert list(mine.index) == list(fresh.index)
        for c in customers.RFM_FEATURES:
            assert np.allclose(mine[c].astype(float), fresh[c].astype(float))


def test_history_ends_with_the_segments_of_the_model(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    found = plans.segment_history(spark, base, str(tmp_path)).toPandas()
    last = found[found["month"] == found["month"].max()].set_index("customer_id").sort_index()
    rfm = customer_plans.customer_rfm(spark, base).toPandas().set_index("customer_id").sort_index()
    assert list(last.index) == list(rfm.index)
    assert found.groupby("cluster")["segment"].nunique().eq(1).all()
    own = plans.segment(customers.iqr_filter_sequential(
        customers.rfm(clean_segmentation_lines(invoice_lines(spark, base))))).toPandas().set_index("customer_id")
    assert len(own) < len(last)
    assert (last.loc[own.index, "cluster"] == own["cluster"]).all()
    assert (last.loc[own.index, "segment"] == own["segment"]).all()


def newton(x, y, penalty):
    """Coefficients, intercept first, that minimise mean log loss and the penalty."""
    x = np.column_stack([np.ones(len(x)), x])
    w, keep = np.zeros(x.shape[1]), 2 * penalty * np.diag([0, *[1] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (p - y) / len(y) + keep @ w
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + keep, gradient)
    return w


def test_repeat_purchase_model_is_the_best_one(spark, tmp_path):
    clean = clean_segmentation_lines(made_up(spark, 2))
    until = dt.datetime(2024, 1, 10)
    assert loyalty.fit_repeat_purchases(clean, until, f"{tmp_path}/model")
    then = customers.rfm(clean.where(f"invoice_ts <= '{until}'"), until).toPandas()
    later = {r.customer_id for r in clean.where(f"invoice_ts > '{until}'").collect()}
    x = np.log1p(then[customers.RFM_FEATURES].to_numpy(float))
    x = (x - x.mean(0)) / x.std(0)
    y = then["customer_id"].isin(later).to_numpy(float)
    assert 0 < y.mean() < 1
    w = newton(x, y, loyalty.PENALTY)
    scored = loyalty.score_repeat_purchases(spark.createDataFrame(then), f"{tmp_path}/model").toPandas()
    expected = dict(zip(then["customer_id"], 1 / (1 + np.exp(-(w[0] + x @ w[1:])))))
    assert np.allclose(scored["probability"], scored["customer_id"].map(expected), atol=1e-6)


@pytest.mark.parametrize("back", [True, False])
def test_when_all_or_none_come_back(spark, tmp_path, back):
    days = [(c, d) for c in "abc" for d in (1, 2 + ord(c) % 2, 200)[:3 if back else 2]]
    rows = [(f"{c}{d}", "1", "MUG", 1, dt.datetime(2024, 1, 1) + dt.timedelta(days=d), 2.0, c, "EIRE") for c, d in days]
    clean = clean_segmentation_lines(spark.createDataFrame(rows, SCHEMA))
    assert loyalty.fit_repeat_purchases(clean, dt.datetime(2024, 2, 1), f"{tmp_path}/model")
    scores = loyalty.score_repeat_purchases(customers.rfm(clean), f"{tmp_path}/model").collect()
    assert [round(r.probability, 9) for r in scores] == [float(back)] * 3
    assert not loyalty.fit_repeat_purchases(clean, dt.datetime(2023, 1, 1), f"{tmp_path}/none")


def test_channels_are_counted_once(spark):
    at = dt.datetime(2024, 5, 1, 12)
    till = [("t1", "1", "MUG", 2, at, 5.0, "7", "EIRE"), ("t1", "1", "MUG", 2, at, 5.0, "7", "EIRE"),
            ("t2", "1", "MUG", -1, at, 5.0, "8", "EIRE")]
    uploads = [("t1", "1", "MUG", 9, at, 9.0, "7", "EIRE"), ("t2", "1", "MUG", 9, at, 9.0, "8", "EIRE"),
               ("u1", "1", "MUG", 1, at - dt.timedelta(days=3, hours=1), 4.0, "7", "EIRE"),
               ("u2", "1", "MUG", 1, at - dt.timedelta(days=3), 4.0, "9", "EIRE")]
    ledger = channels.merge_channels(spark.createDataFrame(till, SCHEMA), spark.createDataFrame(uploads, SCHEMA))
    assert ledger.count() == 5
    assert sorted(map(tuple, channels.value_customers(ledger).collect())) == [
        ("7", 24.0, 20.0, 4.0, 2, at, 0), ("9", 4.0, 0.0, 4.0, 1, at - dt.timedelta(days=3), 3)]
