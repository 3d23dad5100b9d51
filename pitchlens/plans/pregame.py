"""What the first-pitch report said on the morning of each start."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens import schema as S
from pitchlens.functions.shares import round_pct, unrounded_share
from pitchlens.operators.joins import restrict_to_roster
from pitchlens.plans.first_pitch import first_pitch_detail
from pitchlens.session import materialised
from pitchlens.streaming.upsert import newest_per_key

#: Game ids are widened by this factor to tell a game's versions apart.
_VERSIONS = 10_000


def game_versions(pitches: DataFrame) -> DataFrame:
    """Every game as it was known after each day on which rows of it arrived.

    Adds `known_from` and `known_to`, the first and last morning on which that
    version was the latest (null if it still is). A game's rows arrive on few
    days, so most are there once. `game_pk` tells the versions apart.
    """
    arrived = F.to_date("ingested_at")
    order = Window.partitionBy(*S.GAME_KEY).orderBy("day")
    days = pitches.select(*S.GAME_KEY, arrived.alias("day")).distinct().select(
        *S.GAME_KEY, "day", F.lead("day").over(order).alias("known_to"), F.row_number().over(order).alias("version"))
    return pitches.join(days, S.GAME_KEY).where(arrived <= F.col("day")).withColumn(
        "game_pk", F.col("game_pk") * _VERSIONS + F.col("version")).withColumn("known_from", F.date_add("day", 1)).drop("day", "version")


def pregame_reports(pitches: DataFrame, roster: DataFrame, codes: DataFrame,
                    start: dt.date = S.DEFAULT_START, end: dt.date = S.DEFAULT_END) -> DataFrame:
    """Each first pitch of the detail beside the commonest one that a report of that morning had for its bucket.

    That report knows only the rows delivered before the day began. `earlier` is
    how many first pitches it counts, `expected` their commonest name (ties go to
    the first by code point) with its rounded share, and `hit` whether it was
    thrown.
    """
    columns = ["pitcher", "name", "game_pk", "game_date", "at_bat_number", "bucket", "pitch_name"]
    thrown = first_pitch_detail(newest_per_key(pitches), roster, codes, start, end).select(*columns).where(F.col("pitch_name").isNotNull())
    thrown = materialised(thrown, "first-pitches")
    versions = materialised(game_versions(restrict_to_roster(pitches, roster)), "game-versions")
    known = first_pitch_detail(newest_per_key(versions.drop("known_from", "known_to")), roster, codes, start, end).where(F.col("pitch_name").isNotNull())
    known = known.join(versions.select(*S.GAME_KEY, "known_from", "known_to").distinct(), S.GAME_KEY)
    # A first pitch counts from the morning after its game, as long as that version of the game is the latest.
    known = known.withColumn("known_from", F.greatest("known_from", F.date_add("game_date", 1))).where("known_to is null or known_from <= known_to")

    key = ["pitcher", "bucket", "pitch_name"]
    begins = known.select(*key, F.col("known_from").alias("day"), F.lit(1).alias("change"))
    ends = known.where("known_to is not null").select(*key, F.date_add("known_to", 1).alias("day"), F.lit(-1).alias("change"))
    changes = begins.unionByName(ends).groupBy(*key, "day").agg(F.sum("change").alias("change")).withColumn("asked", F.lit(False))
    asked = thrown.select("pitcher", "bucket", F.col("game_date").alias("day")).distinct().join(changes.select(*key).distinct(), ["pitcher", "bucket"])
    asked = asked.select(*key, "day", F.lit(0).cast("long").alias("change"), F.lit(True).alias("asked"))
    sofar = F.sum("change").over(Window.partitionBy(*key).orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0))
    counts = changes.unionByName(asked).withColumn("count", sofar).where("asked and count > 0")
    report = counts.groupBy("pitcher", "bucket", F.col("day").alias("game_date")).agg(
        F.sum("count").alias("total"), F.min(F.struct((-F.col("count")).alias("less"), "pitch_name")).alias("top"))
    return thrown.join(report, ["pitcher", "bucket", "game_date"], "left").select(
        *columns, F.coalesce("total", F.lit(0)).alias("earlier"), F.col("top.pitch_name").alias("expected"),
        round_pct(unrounded_share(-F.col("top.less"), "total")).alias("expected_pct"), (F.col("top.pitch_name") == F.col("pitch_name")).alias("hit"))
