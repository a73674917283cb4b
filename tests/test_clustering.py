"""K-means and silhouette checked against brute force on small built points."""

import os
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from tillroll.operators import clustering, segments
from tillroll.plans import segments as segment_plans


def _points(spark, n=120, seed=7):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0], [4, 4, 0], [0, 5, 5]], dtype=float)
    x = np.vstack([c + rng.normal(size=(n // 3, 3)) for c in centres])
    # Two identical points, as repeated customers would give.
    x = np.vstack([x, x[:1], x[:1]])
    pdf = pd.DataFrame(x, columns=clustering.Z_COLUMNS)
    pdf.insert(0, "customer_id", [f"c{i}" for i in range(len(pdf))])
    return spark.createDataFrame(pdf), pdf


def _check_fixed_point(pdf, labels, k):
    x = pdf[clustering.Z_COLUMNS].to_numpy()
    assert set(labels) == set(range(k)), "every cluster is non-empty"
    cent = np.vstack([x[labels == c].mean(0) for c in range(k)])
    d = ((x[:, None, :] - cent[None, :, :]) ** 2).sum(2)
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(1) + 1e-9), "each point sits with a nearest centroid"


def test_kmeans_is_fixed_point_and_repeatable(spark):
    sdf, pdf = _points(spark)
    a = clustering.kmeans_assign(sdf, k=3).toPandas().set_index("customer_id").loc[pdf["customer_id"]]
    _check_fixed_point(pdf, a["cluster"].to_numpy(), 3)
    b = clustering.kmeans_assign(sdf, k=3).toPandas().set_index("customer_id").loc[pdf["customer_id"]]
    assert (a["cluster"].to_numpy() == b["cluster"].to_numpy()).all()


def test_nearest_centroids_match_brute_force():
    rng = np.random.default_rng(2)
    x, centroids = rng.integers(0, 5, (500, 3)).astype(float), rng.integers(0, 5, (6, 3)).astype(float)
    square = ((x[:, None] - centroids) ** 2).sum(2)
    nearest, least = clustering._nearest(np.ascontiguousarray(x.T), centroids)
    assert (nearest == square.argmin(1)).all() and (least == square.min(1)).all()


def test_a_round_has_no_more_tasks_than_can_run_at_once(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 100)
    try:
        points = clustering.prepare_points(_points(spark)[0])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert points.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def _brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(2))
    out = np.zeros(len(x))
    for i in range(len(x)):
        same = lab == lab[i]
        if same.sum() <= 1:
            continue
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        out[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    return out


@pytest.mark.parametrize("block_size", [7, 2048])
def test_silhouette_matches_brute_force(spark, block_size):
    sdf, pdf = _points(spark, n=60)
    rng = np.random.default_rng(1)
    pdf["cluster"] = rng.integers(0, 4, len(pdf)).astype("int32")
    pdf.loc[0, "cluster"] = 4  # a cluster of one member scores 0
    labeled = spark.createDataFrame(pdf)
    got = (clustering.silhouettes(labeled, ["cluster"], block_size=block_size).toPandas()
           .set_index("customer_id").loc[pdf["customer_id"], "silhouette"].to_numpy())
    want = _brute_silhouette(pdf[clustering.Z_COLUMNS].to_numpy(), pdf["cluster"].to_numpy())
    assert np.allclose(got, want, atol=1e-9)


def test_inertia_matches_brute_force(spark):
    sdf, pdf = _points(spark, n=30)
    pdf["cluster"] = (np.arange(len(pdf)) % 3).astype("int32")
    got = clustering.cluster_inertia(spark.createDataFrame(pdf)).toPandas()
    x = pdf[clustering.Z_COLUMNS].to_numpy()
    want = sum(((x[pdf["cluster"] == c] - x[pdf["cluster"] == c].mean(0)) ** 2).sum() for c in range(3))
    assert np.isclose(got["inertia"].iloc[0], want)
    assert np.isclose(got["sq_distance"].sum(), want)


def test_choose_k_takes_first_best_then_caps(spark):
    sweep = spark.createDataFrame([(2, 9.0, 0.4), (3, 8.0, 0.6), (7, 5.0, 0.6), (8, 4.0, 0.7)],
                                  "k int, inertia double, silhouette double")
    row = clustering.choose_k(sweep).first()
    assert (row["best_k"], row["chosen_k"]) == (8, 5)
    tie = clustering.choose_k(sweep.where("k < 8")).first()
    assert (tie["best_k"], tie["chosen_k"]) == (3, 3)


def test_label_rules_in_order(spark):
    rows = [("a", 10.0, 10, 5, 0), ("b", 1.0, 1, 200, 1), ("c", 3.0, 1, 50, 2), ("d", 1.5, 2, 100, 3),
            ("e", 4.0, 3, 100, 4), ("f", 4.0, 1, 10, 5)]
    df = spark.createDataFrame(rows, "customer_id string, monetary double, frequency long, recency long, cluster int")
    got = {r["cluster"]: (r["segment"], r["segment_description"]) for r in segments.label_clusters(df).collect()}
    # Means over all customers: F = 3, M = 23.5 / 6.
    assert {c: v[0] for c, v in got.items()} == {
        0: "VIP Customers", 1: "At-Risk Customers", 2: "Occasional Shoppers", 3: "Low Spenders",
        4: "Segment 4", 5: "New Customers"}
    assert got[4][1] == "Mixed characteristics"


def test_segmentation_job_on_small_tables(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    seg = segment_plans.segment_customers(spark, base).toPandas()
    assert list(seg.columns) == segment_plans.SEGMENT_COLUMNS
    assert seg["customer_id"].is_unique
    k = seg["cluster"].nunique()
    assert 2 <= k <= 5
    assert set(seg["cluster"]) == set(range(k))


def test_export_round_trip_is_exact(spark, data_dir):
    import tempfile
    base = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="tillroll-export-")
    back = segment_plans.export_segments(spark, base, out).toPandas().set_index("customer_id").sort_index()
    seg = segment_plans.segment(segment_plans._trimmed(spark, base)).toPandas().set_index("customer_id").sort_index()
    assert list(back.index) == list(seg.index)
    for c in ("monetary", "frequency", "recency"):
        assert (back[c].to_numpy() == seg[c].to_numpy()).all()
    assert os.path.isdir(os.path.join(out, "summary"))


def test_distances_are_summed_by_cluster_in_little_memory():
    rng = np.random.default_rng(8)
    points = pd.DataFrame(rng.normal(size=(70_000, 3)), columns=["x", "y", "z"])
    points["k2"], points["k3"] = rng.integers(0, 2, 70_000), rng.integers(0, 3, 70_000)
    sizes = {"k2": np.zeros(2), "k3": np.zeros(3)}
    shared = SimpleNamespace(value=clustering._by_clusters(points, ["x", "y", "z"], sizes))
    some = points.head(40).assign(_sums=[[] for _ in range(40)])
    tracemalloc.start()
    got = np.array(next(clustering._add_distances(shared, ["x", "y", "z"])(iter([some])))["_sums"].tolist())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    for i in (0, 39):
        far = np.sqrt(((points[["x", "y", "z"]] - points.loc[i, ["x", "y", "z"]].astype(float)) ** 2).sum(axis=1))
        want = [far[points[k] == c].sum() for k, n in (("k2", 2), ("k3", 3)) for c in range(n)]
        assert np.allclose(got[i], want, rtol=1e-12)
    assert peak < 4_000_000
