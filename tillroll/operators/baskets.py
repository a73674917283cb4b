"""Products bought together, and what to offer each customer next.

Products are numbered in the order of their codes.  An invoice is the sorted list of
its products' numbers, which no invoice can make longer than the catalogue, and its
pairs are counted where they are formed, so only counts are shuffled.  Invoices with
very many products are dealt out in strips.

Offers are a product of two matrices: which products each customer owns, and how
alike the products are.  Similarities go to the tasks one block of columns at a time,
and of each block only a customer's best offers come back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import has_customer, valid_sale
from tillroll.functions.ranking import global_positions
from tillroll.session import checkpoint_dir, materialize, shuffle_partitions

STRIP = 64  # products of an invoice whose pairs one row stands for
PLACES = 9  # of a score; beyond them it depends on the order of addition
BLOCK_VALUES = 1_000_000  # similarities that the driver and tasks hold at once (8 MB)


def product_lines(lines: DataFrame) -> DataFrame:
    """Sold lines of real products, whose codes begin with a digit."""
    return lines.where(valid_sale() & F.col("stock_code").rlike("^[0-9]"))


def _kept(table: DataFrame) -> DataFrame:
    """Cache a table of products, so that joins know its size and send it to all tasks only if it is small."""
    table = table.persist()
    table.count()
    return table


def _numbered(sold: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Products (stock_code, product, invoices) and baskets (invoice, items), the products' numbers in order."""
    codes = _kept(global_positions(sold.select("stock_code").distinct(), ["stock_code"], "product"))
    baskets = materialize(sold.join(codes, "stock_code").groupBy("invoice")
                          .agg(F.sort_array(F.collect_set("product")).alias("items")))
    invoices = baskets.select(F.explode("items").alias("product")).groupBy("product").agg(
        F.count("*").alias("invoices"))
    return _kept(codes.join(invoices, "product")), baskets


def _pairs(sold: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Products, and each pair of them on the same invoice: a, b, invoices_both, similarity, lift."""
    products, baskets = _numbered(sold)
    strips = (baskets.where(F.size("items") > 1)
              .select("items", F.explode(F.sequence(F.lit(1), F.size("items"), F.lit(STRIP))).alias("first"))
              .repartition(shuffle_partitions(sold.sparkSession)))
    n = products.count()
    both = (strips.select("items", "first", F.posexplode(F.slice("items", F.col("first"), F.lit(STRIP))))
            .select(F.col("col").alias("a"), F.explode(F.slice(
                "items", F.col("first") + F.col("pos") + 1, F.size("items"))).alias("b"))
            .groupBy((F.col("a") * n + F.col("b")).alias("pair"))  # one number is a shorter key than two
            .agg(F.count("*").alias("invoices_both"))
            .select(F.expr(f"pair div {n}").alias("a"), (F.col("pair") % n).alias("b"), "invoices_both"))
    total = baskets.select(F.count("*")).scalar()
    size = F.col("invoices_a").cast("double") * F.col("invoices_b")
    for side in "ab":
        both = both.join(products.select(F.col("product").alias(side), F.col("stock_code").alias(f"product_{side}"),
                                         F.col("invoices").alias(f"invoices_{side}")), side)
    return products, both.withColumn("lift", F.col("invoices_both") * total / size).withColumn(
        "similarity", F.col("invoices_both") / F.sqrt(size))


def bought_together(lines: DataFrame) -> DataFrame:
    """How often each two products are on the same invoice.

    One row per pair that shares an invoice, ``product_a`` before ``product_b``: the
    invoices with each and with both, ``lift`` (how much more often than by chance) and
    ``similarity`` (cosine of the products' invoices).  A product counts once on an
    invoice, however many lines name it.
    """
    return _pairs(product_lines(lines))[1].select(
        "product_a", "product_b", "invoices_a", "invoices_b", "invoices_both", "lift", "similarity")


def cross_sell_offers(lines: DataFrame, n: int = 5, block_values: int = BLOCK_VALUES) -> DataFrame:
    """The ``n`` products that go best with what each customer owns and that they don't own.

    A product's score is the sum of its similarities in ``bought_together`` to all the
    products that the customer owns.  Returns customer_id, rank, stock_code and score,
    best first and by code where scores are equal; products without a score are no offer.
    """
    spark = lines.sparkSession
    sold = product_lines(lines)
    products, pairs = _pairs(sold)
    pairs = materialize(pairs.select("a", "b", "similarity"))
    owned = materialize(
        sold.where(has_customer()).join(products, "stock_code")
        .groupBy("customer_id").agg(F.collect_set("product").alias("owned")))  # a catalogue at most
    size = products.count()
    width = max(1, block_values // max(size, 1))
    found = spark.createDataFrame([], "customer_id string, product long, score double")
    for start in range(0, size, width):
        shared = spark.sparkContext.broadcast(_block(pairs, size, start, min(start + width, size)))
        # Each block's offers are stored, so that its similarities can go before the next one's come.
        found = found.unionAll(materialize(owned.mapInArrow(_best(shared, start, n), found.schema)))
        if checkpoint_dir(spark):
            shared.destroy()
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .join(products.select("product", "stock_code"), "product")
            .select("customer_id", "rank", "stock_code", "score"))


def _block(pairs: DataFrame, size: int, start: int, stop: int) -> np.ndarray:
    """Similarities of all products (rows) to those from ``start`` to before ``stop`` (columns)."""
    inside = [F.col(side).between(start, stop - 1) for side in "ab"]
    a, b, similarity = (c.to_numpy() for c in pairs.where(inside[0] | inside[1]).toArrow().columns)
    alike = np.zeros((size, stop - start))
    for row, column in ((a, b), (b, a)):
        here = (column >= start) & (column < stop)
        alike[row[here], column[here] - start] = similarity[here]
    return alike


def _best(shared, start: int, n: int):
    """Each customer's best offers among the products of one block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alike = shared.value
        width = alike.shape[1]
        for batch in batches:
            who, product, score = [], [], []
            for row, owned in enumerate(batch.column("owned").to_pylist()):
                sums = alike[owned].sum(axis=0)
                sums[[p - start for p in owned if start <= p < start + width]] = 0
                sums = sums.round(PLACES)
                least = np.partition(sums, -n)[-n] if n < width else 0
                best = np.flatnonzero((sums >= least) & (sums > 0))
                best = best[np.argsort(-sums[best], kind="stable")[:n]]
                who += [row] * len(best)
                product.append(best + start)
                score.append(sums[best])
            if who:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("customer_id").take(pa.array(who)), pa.array(np.concatenate(product)),
                     pa.array(np.concatenate(score))], ["customer_id", "product", "score"])

    return run
