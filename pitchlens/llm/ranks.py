"""Numbering all rows of a table in a given order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from pitchlens.session import materialised


def sum_before(rows: DataFrame, group: str, at: str, value: Column, name: str, part: int = 256) -> DataFrame:
    """Adds to each row the sum of `value` over the rows of its group with a smaller whole number `at`.

    Groups are cut into parts by `at`; a row's sum is that of the parts before
    its own and of the earlier rows in it. The rows are read twice.
    """
    own = rows.withColumn("_value", value).withColumn("_part", F.floor(F.col(at) / part))
    earlier = lambda window: F.coalesce(F.sum("_value").over(window.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    sizes = own.groupBy(group, "_part").agg(F.sum("_value").alias("_value"))
    offsets = sizes.select(group, "_part", earlier(W.partitionBy(group).orderBy("_part")).alias("_offset"))
    within = own.withColumn("_within", earlier(W.partitionBy(group, "_part").orderBy(at)))
    return within.join(offsets, [group, "_part"]).withColumn(name, F.col("_offset") + F.col("_within")).drop("_value", "_part", "_offset", "_within")


def numbered(rows: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """The rows with their position, from 1, in an order that leaves no two different rows tied.

    Rows are dealt into ranges of the order; each range numbers its own and
    adds how many rows the ranges before it hold.
    """
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = dealt.withColumn("_range", F.spark_partition_id()).withColumn("_seen", F.monotonically_increasing_id())
    dealt = materialised(dealt, "ranges")
    sizes = dealt.groupBy("_range").agg(F.count("*").alias("_size"), F.min("_seen").alias("_first"))
    before = F.coalesce(F.sum("_size").over(W.orderBy("_range").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_range", (before - F.col("_first") + 1).alias("_offset"))
    return dealt.join(F.broadcast(offsets), "_range").withColumn(name, F.col("_seen") + F.col("_offset")).drop("_range", "_seen", "_offset")
