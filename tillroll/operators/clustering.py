"""K-means clustering of scaled customers, inertia and exact silhouettes.

K-means runs every restart (and, for a sweep, every k) at once: each Lloyd
round is one pass over the cached points in which every partition assigns its
points for all configurations and returns only per-cluster partial sums
(``mapInPandas`` with NumPy), which Spark adds up by configuration and cluster.
Only centroids (at most a few hundred triples) reach the driver.  Starts are
k-means++ with keys derived from a hash of the customer id, so a seed gives
the same start whatever the partitioning.  A configuration stops when a round
leaves every assignment unchanged: a k-means fixed point, where each centroid
is the mean of its members and each point sits with its nearest centroid.

The silhouette is exact: it needs every pairwise distance, so blocks of at most
``block_size`` points are sent to all tasks one after the other, and each task adds
up its points' distances by cluster.  Nothing is shuffled.  Work grows with the
square of the point count, as the measure itself does.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize, ship_library

Z_COLUMNS = ["z_monetary", "z_frequency", "z_recency"]
_MASK = (1 << 64) - 1
CACHED_PAIRS = 32_768  # distances that fit a processor's cache


def mix(h: np.ndarray, salt: int) -> np.ndarray:
    """splitmix64 of ``h`` xor ``salt``: a well-spread 64-bit hash, vectorised."""
    z = (h.astype(np.uint64) ^ np.uint64(salt & _MASK))
    with np.errstate(over="ignore"):
        z = z + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return z


def _uniform(h: np.ndarray, seed: int, rnd: int) -> np.ndarray:
    """Uniform numbers in (0, 1) from point hashes, a seed and a round number."""
    z = mix(h, seed * 1_000_003 + rnd * 7_919 + 1)
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


@dataclass
class KMeansFit:
    """Centroids, inertia and round count of each (k, seed) configuration."""
    configs: list[tuple[int, int]]
    centroids: dict[int, np.ndarray] = field(default_factory=dict)
    inertia: dict[int, float] = field(default_factory=dict)
    rounds: dict[int, int] = field(default_factory=dict)

    def best(self, k: int) -> int:
        """Index of the lowest-inertia configuration for ``k`` (first seed wins ties)."""
        cands = [i for i, (kk, _) in enumerate(self.configs) if kk == k and i in self.centroids]
        return min(cands, key=lambda i: (self.inertia[i], i))


def prepare_points(df: DataFrame, columns: Sequence[str] = tuple(Z_COLUMNS), key: str = "customer_id",
                   partitions: int | None = None) -> DataFrame:
    """Points with a 64-bit hash of their key, spread over partitions and materialized.

    Every round passes over them, so by default there are no more tasks than can run at once.
    """
    ship_library(df.sparkSession)
    parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    pts = df.select(key, *[F.col(c).cast("double").alias(c) for c in columns],
                    F.xxhash64(key).alias("_h")).repartition(parts, "_h")
    return materialize(pts)


def _nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each point, the first one on ties, and its squared distance.

    ``x`` holds one row a coordinate, so that every step runs through adjacent numbers.
    """
    nearest, least = np.zeros(x.shape[1], np.intp), np.full(x.shape[1], np.inf)
    square, part = np.empty((2, x.shape[1]))
    for c, centroid in enumerate(centroids):
        square.fill(0)
        for mine, theirs in zip(x, centroid):
            np.subtract(mine, theirs, out=part)
            np.multiply(part, part, out=part)
            np.add(square, part, out=square)
        np.copyto(nearest, c, where=square < least)
        np.minimum(least, square, out=least)
    return nearest, least


def _init_round(points: DataFrame, columns, fit: KMeansFit, chosen: dict[int, list[np.ndarray]],
                rnd: int) -> dict[int, np.ndarray]:
    """One k-means++ round: per configuration pick the next start point with probability
    proportional to its squared distance to the starts so far (uniform in round 0)."""
    need = [(i, k, s) for i, (k, s) in enumerate(fit.configs) if k > rnd]
    cent = {i: np.array(chosen[i]) for i, _, _ in need if chosen[i]}
    cols = list(columns)

    def pick(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[cols].to_numpy(dtype=np.float64)
            across = np.ascontiguousarray(x.T)
            h = pdf["_h"].to_numpy().astype(np.int64).view(np.uint64)
            rows = []
            for i, k, s in need:
                u = _uniform(h, s, rnd)
                if rnd == 0:
                    key = u
                else:
                    d2 = _nearest(across, cent[i])[1]
                    with np.errstate(divide="ignore"):
                        key = np.where(d2 > 0, -np.log(u) / d2, np.inf)
                j = int(np.argmin(key))
                if np.isfinite(key[j]):
                    rows.append((i, float(key[j]), *x[j].tolist()))
            yield pd.DataFrame(rows, columns=["cfg", "key"] + cols)

    schema = "cfg int, key double, " + ", ".join(f"{c} double" for c in cols)
    got = (points.mapInPandas(pick, schema).groupBy("cfg")
           .agg(F.min_by(F.array(*cols), F.struct("key", *cols)).alias("p")).collect())
    return {r["cfg"]: np.array(r["p"], dtype=np.float64) for r in got}


def _lloyd_round(points: DataFrame, columns, active: dict[int, tuple[np.ndarray, np.ndarray | None]]):
    """Assign points for every active configuration; return per-cluster sums, inertia, the
    farthest point of each configuration and, where the previous centroids are given, the
    number of points whose nearest one changed."""
    cols = list(columns)
    dim = len(cols)

    def step(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.ascontiguousarray(pdf[cols].to_numpy(dtype=np.float64).T)
            out = []
            for i, (cur, prev) in active.items():
                k = cur.shape[0]
                lab, dmin = _nearest(x, cur)
                changed = 0 if prev is None else int((_nearest(x, prev)[0] != lab).sum())
                cnt = np.bincount(lab, minlength=k)
                sums = np.stack([np.bincount(lab, weights=x[j], minlength=k) for j in range(dim)], 1)
                for c in range(k):
                    out.append((i, c, int(cnt[c]), *sums[c].tolist(), 0, 0.0, -1.0, *([0.0] * dim)))
                far = int(dmin.argmax())
                out.append((i, -1, 0, *([0.0] * dim), changed, float(dmin.sum()), float(dmin[far]),
                            *x[:, far].tolist()))
            yield pd.DataFrame(out, columns=["cfg", "cl", "cnt"] + [f"s{j}" for j in range(dim)]
                               + ["changed", "inertia", "far_d"] + [f"f{j}" for j in range(dim)])

    schema = ("cfg int, cl int, cnt long, " + ", ".join(f"s{j} double" for j in range(dim))
              + ", changed long, inertia double, far_d double, " + ", ".join(f"f{j} double" for j in range(dim)))
    agg = (points.mapInPandas(step, schema).groupBy("cfg", "cl").agg(
        F.sum("cnt").alias("cnt"), *[F.sum(f"s{j}").alias(f"s{j}") for j in range(dim)],
        F.sum("changed").alias("changed"), F.sum("inertia").alias("inertia"),
        F.max_by(F.array(*[f"f{j}" for j in range(dim)]), "far_d").alias("far")).collect())
    return agg


def fit_kmeans(points: DataFrame, ks: Sequence[int], n_init: int = 10, seed: int = 42,
               max_iter: int = 300, columns: Sequence[str] = tuple(Z_COLUMNS)) -> KMeansFit:
    """Fit k-means for every k in ``ks`` from ``n_init`` seeded k-means++ starts each.

    ``points`` comes from :func:`prepare_points`.
    """
    cols = list(columns)
    n = points.count()
    ks = [k for k in ks if k <= n]
    fit = KMeansFit(configs=[(k, seed + r) for k in ks for r in range(n_init)])
    if not fit.configs:
        return fit
    chosen: dict[int, list[np.ndarray]] = {i: [] for i in range(len(fit.configs))}
    for rnd in range(max(ks)):
        picked = _init_round(points, cols, fit, chosen, rnd)
        for i, p in picked.items():
            chosen[i].append(p)
    cur = {i: np.array(c) for i, c in chosen.items() if len(c) == fit.configs[i][0]}
    prev: dict[int, np.ndarray | None] = {i: None for i in cur}
    # Assignments can only be unchanged if the clusters' sizes are, so only then are they compared.
    sizes: dict[int, list[int]] = {}
    steady: set[int] = set()
    active = set(cur)
    rounds = 0
    while active and rounds < max_iter:
        rounds += 1
        rows = _lloyd_round(points, cols, {i: (cur[i], prev[i] if i in steady else None) for i in active})
        by_cfg: dict[int, dict] = {}
        for r in rows:
            by_cfg.setdefault(r["cfg"], {})[r["cl"]] = r
        for i in list(active):
            info = by_cfg[i]
            k = fit.configs[i][0]
            meta = info[-1]
            new = cur[i].copy()
            empty = False
            for c in range(k):
                r = info[c]
                if r["cnt"] > 0:
                    new[c] = np.array([r[f"s{j}"] for j in range(len(cols))]) / r["cnt"]
                else:
                    new[c] = np.array(meta["far"], dtype=np.float64)
                    empty = True
            fit.inertia[i] = float(meta["inertia"])
            fit.rounds[i] = rounds
            if i in steady and meta["changed"] == 0 and not empty:
                fit.centroids[i] = cur[i]
                active.discard(i)
                continue
            before, sizes[i] = sizes.get(i), [info[c]["cnt"] for c in range(k)]
            (steady.add if sizes[i] == before else steady.discard)(i)
            prev[i], cur[i] = cur[i], new
    for i in active:
        fit.centroids[i] = cur[i]
    return fit


def order_centroids(cent: np.ndarray) -> np.ndarray:
    """Cluster ids renumbered by centroid, lexicographically, so numbering is stable."""
    return np.lexsort(cent.T[::-1])


def assign(points: DataFrame, centroids: np.ndarray, columns: Sequence[str] = tuple(Z_COLUMNS),
           key: str = "customer_id", name: str = "cluster") -> DataFrame:
    """Label every point with its nearest centroid (ids in centroid order)."""
    cols = list(columns)
    order = order_centroids(centroids)
    cent = centroids[order]

    def label(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=np.float64)
            lab = ((x[:, None, :] - cent[None, :, :]) ** 2).sum(2).argmin(1) if len(x) else np.array([], int)
            out = pdf[[key] + cols].copy()
            out[name] = lab.astype(np.int32)
            yield out

    schema = f"{key} string, " + ", ".join(f"{c} double" for c in cols) + f", {name} int"
    return points.mapInPandas(label, schema)


def kmeans_assign(scaled: DataFrame, k: int = 4, n_init: int = 10, seed: int = 42,
                  max_iter: int = 300, columns: Sequence[str] = tuple(Z_COLUMNS)) -> DataFrame:
    """Cluster id per point from the best of ``n_init`` seeded restarts by inertia."""
    pts = prepare_points(scaled, columns)
    fit = fit_kmeans(pts, [k], n_init, seed, max_iter, columns)
    if not fit.centroids:
        return scaled.select("customer_id", *columns, F.lit(None).cast("int").alias("cluster")).limit(0)
    return assign(pts, fit.centroids[fit.best(k)], columns)


def cluster_inertia(labeled: DataFrame, columns: Sequence[str] = tuple(Z_COLUMNS),
                    cluster: str = "cluster", key: str = "customer_id") -> DataFrame:
    """Squared distance of each point to its cluster's mean, and the total (inertia)."""
    means = labeled.groupBy(cluster).agg(*[F.avg(c).alias(f"_m_{c}") for c in columns])
    j = labeled.join(F.broadcast(means), cluster)
    sq = sum(((F.col(c) - F.col(f"_m_{c}")) ** 2 for c in columns), F.lit(0.0))
    out = j.select(key, cluster, sq.alias("sq_distance"))
    total = out.select(F.sum("sq_distance")).scalar()
    return out.withColumn("inertia", total)


def _cluster_sizes(labeled: DataFrame, labels: Sequence[str]) -> dict[str, np.ndarray]:
    """Members of each cluster 0, 1, ... for every labelling."""
    counts = labeled.select(F.explode(F.array(*[
        F.struct(F.lit(lab).alias("labeling"), F.col(lab).alias("cluster")) for lab in labels])).alias("l")
    ).groupBy("l.labeling", "l.cluster").count().collect()  # one row per cluster
    sizes = {lab: np.zeros(1 + max((r["cluster"] for r in counts if r["labeling"] == lab), default=0))
             for lab in labels}
    for r in counts:
        sizes[r["labeling"]][r["cluster"]] = r["count"]
    return sizes


def silhouettes(labeled: DataFrame, labels: Sequence[str], columns: Sequence[str] = tuple(Z_COLUMNS),
                key: str = "customer_id", block_size: int = 200_000) -> DataFrame:
    """Exact Euclidean silhouette of every point for each labelling in ``labels``.

    ``a`` is the mean distance to the other members of the point's cluster,
    ``b`` the smallest mean distance to another cluster; the score is
    ``(b - a) / max(a, b)``, 0 for a point alone in its cluster or when both are 0.
    Returns ``(key, labeling, cluster, silhouette)``.
    """
    cols, labels = list(columns), list(labels)
    sizes = _cluster_sizes(labeled, labels)
    blocks = max(1, math.ceil(sum(sizes[labels[0]]) / block_size))
    schema = ", ".join([f"{key} string", *(f"{c} double" for c in cols), *(f"{lab} int" for lab in labels),
                        "_sums array<double>"])
    points = labeled.select(key, *cols, *labels, F.array().cast("array<double>").alias("_sums"))
    for block in range(blocks):
        # A block has a bounded number of points; they meet all others where those are.
        others = labeled.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == block).select(*cols, *labels).toPandas()
        shared = labeled.sparkSession.sparkContext.broadcast(_by_clusters(others, cols, sizes))
        points = points.mapInPandas(_add_distances(shared, cols), schema)
        if blocks > 1:
            points = materialize(points)

    def score(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            sums, start = np.array(pdf["_sums"].tolist()), 0
            for lab in labels:
                size, rows = sizes[lab], np.arange(len(pdf))
                total, own = sums[:, start:start + len(size)], pdf[lab].to_numpy()
                start += len(size)
                a = total[rows, own] / np.maximum(size[own] - 1, 1)
                mean = np.where(size > 0, total / np.maximum(size, 1), np.inf)
                mean[rows, own] = np.inf
                b = mean.min(axis=1)
                most = np.maximum(a, b)
                known = (size[own] > 1) & np.isfinite(b) & (most > 0)
                found = np.where(known, b - a, 0) / np.where(known, most, 1)
                yield pd.DataFrame({key: pdf[key], "labeling": lab, "cluster": own, "silhouette": found})

    return points.mapInPandas(score, f"{key} string, labeling string, cluster int, silhouette double")


def _by_clusters(others: pd.DataFrame, cols: list[str], sizes: dict[str, np.ndarray]):
    """Coordinates of points, those in the same clusters of every labelling together.

    Also returns where each such run starts and ends, and the clusters that it belongs to.
    """
    kinds, kind = np.unique(others[list(sizes)].to_numpy(), axis=0, return_inverse=True)
    kind = kind.ravel()
    points = others[cols].to_numpy(np.float64)[np.argsort(kind, kind="stable")]
    ends = np.bincount(kind, minlength=len(kinds)).cumsum().astype(int)
    member = np.hstack([np.eye(len(size))[kinds[:, i]] for i, size in enumerate(sizes.values())])
    return np.ascontiguousarray(points.T), np.append(0, ends), member


def _add_distances(shared, cols: list[str]):
    """Add each point's distances to a block of points, summed up by cluster, to ``_sums``."""
    def sum_up(x: np.ndarray, others: np.ndarray) -> np.ndarray:
        square = 0.0
        for mine, theirs in zip(x.T, others):
            apart = mine[:, None] - theirs
            apart *= apart
            square += apart
        return np.sqrt(square, out=square).sum(axis=1)

    def add(batches):
        others, ends, member = shared.value
        for pdf in batches:
            x = pdf[cols].to_numpy(np.float64)
            sums = np.zeros((len(x), len(member)))
            for i, (first, end) in enumerate(zip(ends[:-1], ends[1:])):
                for start in range(first, end, CACHED_PAIRS):
                    some = others[:, start:min(start + CACHED_PAIRS, end)]
                    step = max(1, CACHED_PAIRS // some.shape[1])
                    for k in range(0, len(x), step):
                        sums[k:k + step, i] += sum_up(x[k:k + step], some)
            if len(x):
                before = np.array(pdf["_sums"].tolist())
                sums = sums @ member
                pdf["_sums"] = list(sums + before if before.size else sums)
            yield pdf

    return add


def silhouette_scores(labeled: DataFrame, columns: Sequence[str] = tuple(Z_COLUMNS),
                      cluster: str = "cluster", key: str = "customer_id") -> DataFrame:
    """Silhouette of every point of one clustering, with the mean on every row."""
    s = silhouettes(labeled, [cluster], columns, key).select(key, "cluster", "silhouette")
    mean = s.select(F.avg("silhouette")).scalar()
    return s.withColumn("mean_silhouette", mean)


def k_sweep(scaled: DataFrame, ks: Sequence[int] = range(2, 11), n_init: int = 10, seed: int = 42,
            max_iter: int = 300, columns: Sequence[str] = tuple(Z_COLUMNS)):
    """Inertia and mean silhouette of the best clustering for each k.

    Returns ``(sweep, labeled, fit)``: the sweep rows, the points with one
    label column ``k<k>`` per k, and the fitted configurations.
    """
    pts = prepare_points(scaled, columns)
    fit = fit_kmeans(pts, list(ks), n_init, seed, max_iter, columns)
    done = sorted({k for i, (k, _) in enumerate(fit.configs) if i in fit.centroids})
    labeled = pts.select("customer_id", *columns)
    for k in done:
        lab = assign(pts, fit.centroids[fit.best(k)], columns, name=f"k{k}").select("customer_id", f"k{k}")
        labeled = labeled.join(lab, "customer_id")
    labeled = materialize(labeled)
    spark = scaled.sparkSession
    if not done:
        empty = spark.createDataFrame([], "k int, inertia double, silhouette double")
        return empty, labeled, fit
    sil = silhouettes(labeled, [f"k{k}" for k in done], columns)
    means = sil.groupBy("labeling").agg(F.avg("silhouette").alias("silhouette"))
    inert = spark.createDataFrame([(f"k{k}", k, fit.inertia[fit.best(k)]) for k in done],
                                  "labeling string, k int, inertia double")
    sweep = inert.join(means, "labeling").select("k", "inertia", "silhouette")
    return sweep, labeled, fit


def choose_k(sweep: DataFrame, cap: int = 5) -> DataFrame:
    """The smallest k with the highest silhouette, then capped at ``cap``."""
    best = sweep.agg(F.min_by(F.struct("k", "silhouette"),
                              F.struct((-F.col("silhouette")).alias("s"), F.col("k"))).alias("b"))
    return best.select(F.col("b.k").cast("int").alias("best_k"), F.col("b.silhouette").alias("best_silhouette"),
                       F.least(F.col("b.k"), F.lit(cap)).cast("int").alias("chosen_k"))


def cluster_distribution(labeled: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Members and percent of members per cluster."""
    g = labeled.groupBy(cluster).agg(F.count(F.lit(1)).alias("customers"))
    return g.select(cluster, "customers",
                    (100.0 * F.col("customers") / F.sum("customers").over(Window.partitionBy())).alias("pct"))
