"""Counts and percentage shares with the report's rounding.

A share is count / total * 100, then rounded to one decimal with ties to
even, computed in doubles in exactly that order: (count / total * 100 * 10)
rounded to an integer half-even, divided by 10. So 1/16 gives 6.2, 3/16
gives 18.8 and 23/80 gives 28.7. Spark's round() rounds half up and bround()
works on the decimal value; rint() on the double matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unrounded_share(count: Column | str, total: Column | str) -> Column:
    """count / total * 100 as a double, not rounded."""
    c = F.col(count) if isinstance(count, str) else count
    t = F.col(total) if isinstance(total, str) else total
    return c / t * F.lit(100)


def round_pct(share: Column) -> Column:
    """Round a percentage to one decimal, ties to even, in doubles."""
    return F.rint(share * F.lit(10)) / F.lit(10)


def counts_with_pct(rows: DataFrame, group: list[str], value: str, out_value: str | None = None,
                    rounded: bool = True, pct_col: str = "pct", weight: str | None = None) -> DataFrame:
    """Count rows per (group, value) and give each count's share of its group.

    Rows whose `value` is null are left out of both counts and totals, and
    unobserved combinations get no zero row. The count is a partial
    (map-side) aggregate, so the shuffle moves one row per observed
    combination per task, and the share is a window over those counts only.
    With `weight`, rows are pre-aggregated counts and their weights are summed.
    """
    out_value = out_value or value
    counted = (
        rows.where(F.col(value).isNotNull())
        .groupBy(*group, value)
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).cast("long").alias("count"))
    )
    if out_value != value:
        counted = counted.withColumnRenamed(value, out_value)
    total = F.sum("count").over(Window.partitionBy(*group)) if group else F.sum("count").over(Window.partitionBy())
    share = unrounded_share(F.col("count"), total)
    return counted.withColumn(pct_col, round_pct(share) if rounded else share)
