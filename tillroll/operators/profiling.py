"""Profiles and distributions: column profile, numeric summary, box plots,
histogram, density curves, exact-size sample and correlations.

The chart-shaped results are the tables a chart would be drawn from.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expr import join_null_safe
from tillroll.functions.quantiles import exact_quantiles
from tillroll.session import shuffle_partitions


def profile_columns(df: DataFrame) -> DataFrame:
    """Position (1-based), name, SQL type, non-NULL count and table row count per column.

    One aggregate over the table; NaN counts as a value.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("name"), F.lit(t).alias("type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, (c, t) in enumerate(df.dtypes)]))
    return counts.select(rows.alias("r"), "_rows").select("r.*", F.col("_rows").alias("rows"))


def unpivot_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                   name: str = "feature", value: str = "value") -> DataFrame:
    """Long form ``(*keep, name, value)`` with NULL and NaN values removed."""
    long = df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns
    ])).alias("_kv")).select(*keep, f"_kv.{name}", f"_kv.{value}")
    return long.where(F.col(value).isNotNull() & ~F.isnan(value))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column."""
    long = unpivot_values(df, columns, name="column")
    moments = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = exact_quantiles(long, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, by=["column"])
    return moments.join(q, "column").select("column", "count", "mean", "std", "min",
                                            "p25", "p50", "p75", "max")


def box_stats(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts per feature
    (and per group of ``by``)."""
    by = list(by)
    long = unpivot_values(df, columns, keep=by)
    keys = by + ["feature"]
    q = exact_quantiles(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=keys)
    q = (q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    v = F.col("value")
    whisk = join_null_safe(long, q.select(*keys, "_lo", "_hi"), keys).groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"))
    return join_null_safe(q, whisk, keys).select(*keys, "q1", "median", "q3", "lower_whisker",
                                                 "upper_whisker", "outliers")


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width bins over [min, max] (last bin closed); empty bins kept.

    A constant column uses [value - 0.5, value + 0.5].  Edges are
    ``lo + i * width`` and each value is checked against its two edges, so no
    value falls in a neighbouring bin by rounding.
    """
    x = F.col(column).cast("double")
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    rng = vals.select(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
    lo = F.when(rng.lo == rng.hi, rng.lo - 0.5).otherwise(rng.lo)
    hi = F.when(rng.lo == rng.hi, rng.hi + 0.5).otherwise(rng.hi)
    width = (hi - lo) / F.lit(float(bins))

    def edge(i):
        return lo + i * width

    guess = F.least(F.greatest(F.floor((F.col("x") - lo) / width), F.lit(0)), F.lit(bins - 1))
    idx = (F.when(F.col("x") < edge(guess), guess - 1)
           .when((F.col("x") >= edge(guess + 1)) & (guess != bins - 1), guess + 1)
           .otherwise(guess))
    counted = (vals.select(F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1)).cast("int").alias("i"))
               .groupBy("i").agg(F.count(F.lit(1)).alias("lines")))
    spine = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("i"))
    out = spine.join(F.broadcast(counted), "i", "left")
    return out.select((F.col("i") + 1).alias("bin"), edge(F.col("i")).alias("lo"),
                      F.when(F.col("i") == bins - 1, hi).otherwise(edge(F.col("i") + 1)).alias("hi"),
                      F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def density_by_group(df: DataFrame, columns: Sequence[str], by: str = "cluster",
                     points: int = 200, cut: float = 3.0, fine: int = 20) -> DataFrame:
    """Gaussian kernel density per group and feature, as on a pair-plot diagonal.

    Bandwidth is Scott's rule ``std * n^-0.2``; the grid runs ``cut``
    bandwidths past the data; curves are scaled by the group's share of rows
    so the groups' curves add up to the overall density.  Values are first
    binned to ``bandwidth / fine`` so the work per group does not grow with
    its row count.
    """
    long = unpivot_values(df, columns, keep=[by])
    total = df.select(F.count(F.lit(1))).scalar()
    stats = long.groupBy(by, "feature").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    stats = stats.withColumn("bw", F.when(F.coalesce(F.col("sd"), F.lit(0.0)) > 0,
                                          F.col("sd") * F.pow(F.col("n"), -0.2)).otherwise(F.lit(1.0)))
    keyed = join_null_safe(long, stats.select(by, "feature", "bw"), [by, "feature"])
    step = F.col("bw") / F.lit(float(fine))
    binned = (keyed.withColumn("xb", F.round(F.col("value") / step) * step)
              .groupBy(by, "feature", "xb").agg(F.count(F.lit(1)).alias("w")))
    grid = stats.select(by, "feature", "n", "bw",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("g"),
                        (F.col("vmin") - cut * F.col("bw")).alias("g0"),
                        (F.col("vmax") + cut * F.col("bw")).alias("g1"))
    grid = grid.withColumn("x", F.col("g0") + (F.col("g1") - F.col("g0")) * F.col("g") / F.lit(points - 1))
    pairs = join_null_safe(grid, binned, [by, "feature"])
    z = (F.col("x") - F.col("xb")) / F.col("bw")
    dens = pairs.groupBy(by, "feature", "g", "x", "n", "bw").agg(
        F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("k"))
    norm = F.lit(1.0 / math.sqrt(2 * math.pi))
    return dens.select(by, "feature", F.col("g").alias("point"), "x",
                       (F.col("k") * norm / (F.col("n") * F.col("bw")) * F.col("n") / total)
                       .alias("density"))


def sample_rows(df: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniformly without replacement.

    Equal rows are counted and their copies numbered; the ``n`` smallest hashes of
    seed, row and copy win.  The same seed therefore gives the same rows however
    the table is split into files.  ``orderBy().limit()`` is a distributed top-k, so
    only ``n`` rows per partition reach the final merge.  Few rows are equal, so they are
    dealt out before they are counted: no task holds all different rows of a large file.
    """
    dealt = df.repartition(shuffle_partitions(df.sparkSession), *df.columns)
    copies = (dealt.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))))
    key = F.xxhash64(F.lit(seed), "_copy", *df.columns)
    return copies.orderBy(key, "_copy", *df.columns).limit(n).select(*df.columns)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` over the rows that have them all.

    NULL when either variable is constant; the diagonal is 1 otherwise.  Values are
    centred first, so that large ones with little spread lose no digits.
    """
    cols = list(columns)
    rows = df.select(*(F.col(c).cast("double").alias(c) for c in cols)).dropna()
    stats = rows.select(F.struct(*(F.avg(c).alias(f"mean_{c}") for c in cols),
                                 *((F.min(c) < F.max(c)).alias(f"varies_{c}") for c in cols))).scalar()
    centred = rows.select(*((F.col(c) - stats.getField(f"mean_{c}")).alias(c) for c in cols))
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    sums = centred.agg(*(F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs))

    def cell(a: str, b: str) -> F.Column:
        first, second = sorted((a, b), key=cols.index)
        r = F.lit(1.0) if a == b else F.col(f"`{first}*{second}`") / F.sqrt(
            F.col(f"`{a}*{a}`") * F.col(f"`{b}*{b}`"))
        varies = stats.getField(f"varies_{a}") & stats.getField(f"varies_{b}")
        return F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("corr"))

    return sums.select(F.explode(F.array(*(cell(a, b) for a in cols for b in cols))).alias("r")).select("r.*")
