"""The report from stored plate appearances, without rereading old pitches.

Each delivery of pitches is reduced once to its plate appearances (PAs), a
small part of the feed's rows and columns, and added to a store. A PA's first
pitch is the greatest of its stored first pitches, so deliveries may arrive in
any order, overlap or be added twice. Rows keep their game date and type:
season, roster and date range are chosen when the report is made.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens import schema as S
from pitchlens.operators.joins import attach_roster_names, broadcast_if_small, validated_roster
from pitchlens.operators.sequence import HALF_INNING_PA, classified, first_labelled_pitch, label_column
from pitchlens.plans.first_pitch import detail_rows, scoped_pitches
from pitchlens.plans.refresh import write_outputs
from pitchlens.session import materialised


def add_delivery(store: str, delivery: DataFrame) -> None:
    """Add the plate appearances of a delivery of pitches to the store."""
    label = label_column(delivery)
    unnumbered = F.count_if(F.col(label).isNotNull() & F.col("pitch_number").isNull())
    rows = delivery.groupBy(*HALF_INNING_PA, "game_date", "game_type").agg(
        first_labelled_pitch(delivery.columns, label).alias("first"),
        # Null only where a labelled pitch lacks its number, which the report refuses.
        F.when(unnumbered == 0, F.coalesce(F.min("pitch_number"), F.lit(0))).alias("pitch_number"))
    rows.write.mode("append").parquet(store)


def stored_detail(spark: SparkSession, store: str, roster: DataFrame, codes: DataFrame,
                  start: dt.date | None = S.DEFAULT_START, end: dt.date | None = S.DEFAULT_END,
                  game_type: str | None = S.REGULAR_SEASON) -> DataFrame:
    """The rows of first_pitch_detail() over every pitch that the store was given."""
    roster = validated_roster(roster)
    stored = spark.read.parquet(store)
    first = F.when(F.col("pitch_number").isNotNull(), F.col("first"))  # reads the number, so that it is checked
    merged = scoped_pitches(stored, roster, start, end, game_type).groupBy(*HALF_INNING_PA).agg(
        F.max(first).alias("first"), F.max("game_date").alias("game_date"))
    label = label_column(stored.select("first.*"))
    return attach_roster_names(detail_rows(classified(merged), codes, label), roster)


def refresh_with_delivery(spark: SparkSession, store: str, delivery: DataFrame, roster: DataFrame, codes: DataFrame,
                          out_root: str, start: dt.date | None = S.DEFAULT_START,
                          end: dt.date | None = S.DEFAULT_END) -> DataFrame:
    """Add a delivery and rewrite the outputs of the rostered pitchers in it; return their summary rows."""
    add_delivery(store, delivery)
    changed = materialised(delivery.select("pitcher").distinct(), "changed-pitchers")
    affected = roster.join(broadcast_if_small(changed), "pitcher", "left_semi")
    return write_outputs(spark, stored_detail(spark, store, affected, codes, start, end), out_root)
