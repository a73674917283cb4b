"""Global row positions without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def global_positions(df: DataFrame, order_by: Sequence[str], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add a gap-free 0-based position in ``order_by`` order.

    The rows are range-partitioned on the order columns and sorted within each
    partition; ``monotonically_increasing_id`` then carries the partition index
    and the row's place inside it.  The per-partition counts (one row per
    partition) give each partition's offset.  Ties in all order columns get
    adjacent positions in an unspecified order.
    """
    order_by = list(order_by)
    parts = partitions or shuffle_partitions(df.sparkSession)
    ranged = (df.repartitionByRange(parts, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_id", F.monotonically_increasing_id()))
    ranged = materialize(ranged.withColumn("_part", F.shiftright("_id", _LOCAL_BITS))
                         .withColumn("_local", F.col("_id").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    sizes = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = ranged.join(F.broadcast(sizes.select("_part", "_offset")), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")) \
        .drop("_id", "_part", "_local", "_offset")
