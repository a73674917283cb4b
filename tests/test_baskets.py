"""Returns, product pairs and offers on invoice lines made up for the test."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict, deque

import pytest

from tillroll.operators import baskets, returns

SCHEMA = ("invoice string, stock_code string, quantity long, invoice_ts timestamp_ntz, price double, "
          "customer_id string")


def queue_matches(rows):
    """First-in-first-out matching, one unit at a time."""
    stock, found = defaultdict(deque), defaultdict(lambda: [0, 0.0, 0.0])
    usable = [r for r in rows if r[5] not in (None, "", "nan") and (r[4] or 0) > 0]
    for invoice, code, quantity, _, price, customer in sorted(usable, key=lambda r: (r[3], r[2] < 0, r[0], r[4])):
        units = stock[customer, code]
        for _ in range(abs(quantity)):
            if quantity > 0:
                units.append((invoice, price))
                continue
            bought, paid = units.popleft() if units else (None, 0.0)
            total = found[customer, code, invoice, bought]
            total[0] += 1
            total[1] += price
            total[2] += paid
    return {k: (n, round(refund, 6), round(paid, 6) if k[3] else None) for k, (n, refund, paid) in found.items()}


def test_returns_take_the_oldest_unit(spark):
    rng = random.Random(4)
    rows = [(f"i{rng.randint(1, 60):02}", rng.choice("AB"), rng.choice([0, 1, 2, 5, 9, -1, -3, -8]),
             dt.datetime(2024, 1, rng.randint(1, 28)), rng.choice([1.0, 2.5, 2.5, 0.0, None, float("nan")]),
             rng.choice(["1", "1", "1", "2", "", "nan", None])) for _ in range(600)]
    found = returns.match_returns(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {tuple(r[:4]): (r.units, round(r.refund, 6), r.paid and round(r.paid, 6)) for r in found} == \
        queue_matches(rows)
    assert len({r[:4] for r in found}) == len(found)


def sales(baskets_of):
    return [(invoice, code, 1, dt.datetime(2024, 1, 1), 1.0, customer)
            for invoice, (customer, codes) in baskets_of.items() for code in codes]


def test_pairs_of_long_invoices_are_all_counted(spark, monkeypatch):
    monkeypatch.setattr(baskets, "STRIP", 7)
    rng = random.Random(5)
    codes = [f"{k}" for k in range(90)]
    bought = {f"i{k}": ("1", rng.sample(codes, rng.choice([1, 2, 30, 90]))) for k in range(20)}
    lines = spark.createDataFrame(sales(bought) * 2 + [("x", "POST", 1, None, 1.0, "1"), ("x", "1", 0, None, 1.0, "1")],
                                  SCHEMA)
    pairs = Counter((a, b) for _, own in bought.values() for a in own for b in own if a < b)
    assert {(r.product_a, r.product_b): r.invoices_both
            for r in baskets.bought_together(lines).collect()} == pairs


@pytest.fixture
def stored(monkeypatch):
    """Plans of the tables that a job stores on its way."""
    plans, store = [], baskets.materialize
    monkeypatch.setattr(baskets, "materialize", lambda df: plans.append(plan(df)) or store(df))
    return plans


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_shuffled_once_and_only_by_invoice(spark, stored):
    pairs = baskets.bought_together(spark.createDataFrame(sales({"i1": ("a", ["1", "2", "3"])}), SCHEMA))
    plans = "".join([*stored, plan(pairs)])
    assert plans.count("hashpartitioning(invoice#") == 1 and "hashpartitioning(stock_code#" not in plans


def test_what_customers_own_is_shuffled_once(spark, stored):
    baskets.cross_sell_offers(spark.createDataFrame(sales({"i1": ("a", ["1", "2"]), "i2": ("b", ["1"])}), SCHEMA))
    plans = "".join(stored)
    assert plans.count("hashpartitioning(customer_id#") == 1 and "hashpartitioning(stock_code#" not in plans


def test_pairs_of_odd_lines(spark):
    lines = sales({None: ("a", ["1", "2", "2", None]), "i1": (None, ["2", "1", "1a", ""]), "i2": ("b", ["7"])})
    found = baskets.bought_together(spark.createDataFrame(lines * 2, SCHEMA)).collect()
    assert {tuple(r[:5]) for r in found} == {("1", "2", 2, 2, 2), ("1", "1a", 2, 1, 1), ("1a", "2", 1, 2, 1)}
    assert {round(r.lift, 9) for r in found} == {1.5}
    assert not baskets.bought_together(spark.createDataFrame([], SCHEMA)).collect()


def test_offers_from_odd_lines(spark):
    lines = sales({None: ("a", ["1", "2", "2", None]), "i1": (None, ["2", "3"]), "i2": ("nan", ["1"]),
                   "i3": ("", ["1"]), "i4": ("b", ["3", "", "POST"])})
    found = baskets.cross_sell_offers(spark.createDataFrame(lines * 2, SCHEMA)).collect()
    assert {tuple(r[:3]) for r in found} == {("a", 1, "3"), ("b", 1, "2")}
    assert not baskets.cross_sell_offers(spark.createDataFrame([], SCHEMA)).collect()


def test_offers_are_the_best_products_not_owned(spark):
    bought = {"i1": ("a", ["1", "2", "3"]), "i2": ("b", ["1", "2"]), "i3": ("c", ["1"]), "i4": ("d", ["9"]),
              "i5": (None, ["2", "4"])}
    lines = spark.createDataFrame(sales(bought), SCHEMA)
    expected = {("a", 1, "4"), ("b", 1, "3"), ("b", 2, "4"), ("c", 1, "2"), ("c", 2, "3")}
    for block in (1, 10, 1_000):  # the blocks the products are cut into change nothing
        found = baskets.cross_sell_offers(lines, block_values=block).collect()
        assert {(r.customer_id, r["rank"], r.stock_code) for r in found} == expected


def test_offers_keep_no_similarities_of_finished_blocks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "checkpoint_dir", lambda _: "a folder", raising=False)
    monkeypatch.setattr(baskets, "materialize", lambda df: df.localCheckpoint())
    sent, send = [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast",
                        lambda context, value: sent.append(send(context, value)) or sent[-1])
    lines = spark.createDataFrame(sales({"i1": ("a", ["1", "2", "3"]), "i2": ("b", ["1", "2"])}), SCHEMA)
    found = baskets.cross_sell_offers(lines, block_values=3)
    blocks = [b for b in sent if b._path]
    assert len(blocks) == 3 and not any(os.path.exists(b._path) for b in blocks)
    assert [(r.customer_id, r.stock_code) for r in found.collect()] == [("b", "3")]
