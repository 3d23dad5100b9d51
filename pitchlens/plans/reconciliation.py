"""Comparing fetched extracts with the landed pitches, game by game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens import schema as S
from pitchlens.sources.extracts import OK, HEADER_ONLY, parsed_attempts, rows_of_used_attempts
from pitchlens.streaming.upsert import newest_per_key


def extract_reconciliation(pitches: DataFrame, extracts: DataFrame) -> DataFrame:
    """Per pitcher and game, how far the successful fetches and the feed agree.

    Counts pitches that both have (`matched`), those of them whose code in the
    feed no fetch has (`relabelled`), those that only fetches have, and those
    that only the feed has although a successful fetch covered their day. Games
    without any of these are left out.
    """
    parsed = parsed_attempts(extracts)
    code = F.coalesce("pitch_type", F.lit("")).alias("code")
    fetched = rows_of_used_attempts(parsed).select(*S.PITCH_KEY, code).dropna(subset=S.PITCH_KEY).distinct()
    feed = newest_per_key(pitches.select(*S.PITCH_KEY, "game_date", "pitch_type", "ingested_at"))
    days = (
        parsed.where(F.col("parsed.status").isin(OK, HEADER_ONLY) & (F.col("start_date") <= F.col("end_date")))
        .select("pitcher", F.explode(F.sequence("start_date", "end_date")).alias("game_date")).distinct().withColumn("covered", F.lit(True))
    )
    in_feed = feed.join(days, ["pitcher", "game_date"], "left").select(
        *S.PITCH_KEY, F.struct(code, F.coalesce("covered", F.lit(False)).alias("covered")).alias("feed"), F.lit(None).cast("string").alias("code"))
    both = in_feed.unionByName(fetched.withColumn("feed", F.lit(None).cast(in_feed.schema["feed"].dataType)))
    # A pitch has few codes, so its set stays small.
    per_pitch = both.groupBy(*S.PITCH_KEY).agg(F.max("feed").alias("feed"), F.collect_set("code").alias("codes"))
    in_both = F.col("feed").isNotNull() & (F.size("codes") > 0)
    counts = per_pitch.groupBy("pitcher", "game_pk").agg(
        F.count_if(in_both).alias("matched"),
        F.count_if(in_both & ~F.array_contains("codes", F.col("feed.code"))).alias("relabelled"),
        F.count_if(F.col("feed").isNull()).alias("only_extract"),
        F.count_if((F.size("codes") == 0) & F.col("feed.covered")).alias("only_feed"),
    )
    return counts.where("matched + only_extract + only_feed > 0")
