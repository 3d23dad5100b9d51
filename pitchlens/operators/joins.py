"""Joins against small dimension tables (roster, code dictionary).

A dimension is broadcast only after its row count has been checked against
a bound; above the bound the join falls back to a shuffle join, where
adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension broadcast to every task. A roster or code dictionary
# is a few hundred rows; a million two-column rows is still well under the
# default broadcast size limit.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when `df` has at most `max_rows` rows, else leave it to a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def validated_roster(roster: DataFrame) -> DataFrame:
    """The roster with a clear failure if a name repeats or an id has two names.

    The check is an expression in the plan, so it costs no extra job; it
    fires when the roster is first evaluated. Both columns carry it, so that
    it holds where a query drops one of them.
    """
    name, pid = F.col("name"), F.col("pitcher")
    names, ids = (F.count(F.lit(1)).over(Window.partitionBy(key)) for key in ("name", "pitcher"))
    fail = lambda *message: F.raise_error(F.concat(*message))

    def checked(value: Column) -> Column:
        return (
            F.when(name.isNull(), fail(F.lit("roster has an entry without a name")))
            .when(pid.isNull(), fail(F.lit("roster has an entry without a pitcher id")))
            .when(names > 1, fail(F.lit("roster repeats the name "), name))
            .when(ids > 1, fail(F.lit("roster lists pitcher id "), pid.cast("string"), F.lit(" under more than one name")))
            .otherwise(value)
        )

    return roster.select(checked(name).alias("name"), checked(pid).alias("pitcher"))


def restrict_to_roster(pitches: DataFrame, roster: DataFrame) -> DataFrame:
    """Keep the pitches of rostered pitchers (a semi-join on pitcher)."""
    ids = broadcast_if_small(roster.select("pitcher"))
    return pitches.join(ids, "pitcher", "left_semi")


def attach_roster_names(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add the roster `name` of each row's pitcher as the first column (inner join)."""
    names = broadcast_if_small(roster.select("pitcher", "name"))
    joined = df.join(names, "pitcher", "inner")
    return joined.select("pitcher", "name", *[c for c in df.columns if c != "pitcher"])
