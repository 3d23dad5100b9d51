"""Declared schemas and default parameters.

Every table is read with one of these schemas; nothing is inferred. The
defaults describe one season of regular-season games and the six situation
buckets of the first-pitch report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The pitch feed, one row per delivered pitch. Natural key:
# (pitcher, game_pk, at_bat_number, pitch_number); repeated deliveries of a
# key are told apart by ingested_at.
PITCHES = T.StructType(
    [
        T.StructField("pitcher", T.LongType()),
        T.StructField("batter", T.LongType()),
        T.StructField("game_pk", T.LongType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("game_type", T.StringType()),
        T.StructField("inning", T.IntegerType()),
        T.StructField("inning_topbot", T.StringType()),
        T.StructField("at_bat_number", T.IntegerType()),
        T.StructField("pitch_number", T.IntegerType()),
        T.StructField("balls", T.IntegerType()),
        T.StructField("strikes", T.IntegerType()),
        T.StructField("outs_when_up", T.IntegerType()),
        T.StructField("pitch_type", T.StringType()),
        T.StructField("pitch_name", T.StringType()),
        T.StructField("release_speed", T.DoubleType()),
        T.StructField("release_spin_rate", T.DoubleType()),
        T.StructField("plate_x", T.DoubleType()),
        T.StructField("plate_z", T.DoubleType()),
        T.StructField("zone", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("events", T.StringType()),
        T.StructField("des", T.StringType()),
        T.StructField("stand", T.StringType()),
        T.StructField("p_throws", T.StringType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("release_pos_x", T.DoubleType()),
        T.StructField("release_pos_z", T.DoubleType()),
        T.StructField("release_extension", T.DoubleType()),
        T.StructField("pfx_x", T.DoubleType()),
        T.StructField("pfx_z", T.DoubleType()),
        T.StructField("vx0", T.DoubleType()),
        T.StructField("vy0", T.DoubleType()),
        T.StructField("vz0", T.DoubleType()),
        T.StructField("ax", T.DoubleType()),
        T.StructField("ay", T.DoubleType()),
        T.StructField("az", T.DoubleType()),
        T.StructField("effective_speed", T.DoubleType()),
        T.StructField("spin_axis", T.IntegerType()),
        T.StructField("sz_top", T.DoubleType()),
        T.StructField("sz_bot", T.DoubleType()),
        T.StructField("launch_speed", T.DoubleType()),
        T.StructField("launch_angle", T.IntegerType()),
        T.StructField("hit_distance_sc", T.IntegerType()),
        T.StructField("on_1b", T.LongType()),
        T.StructField("on_2b", T.LongType()),
        T.StructField("on_3b", T.LongType()),
        T.StructField("fielder_2", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

ROSTER = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("pitcher", T.LongType())]
)

PITCH_CODES = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("name", T.StringType())]
)

PITCH_EXTRACTS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("pitcher", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

DETAIL_ARCHIVE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("game_pk", T.LongType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("pitch_name", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)

# Pitch columns an extract body may carry, with the pitch feed's types.
EXTRACT_ROW = T.StructType(
    [T.StructField("fetch_id", T.LongType())]
    + [
        PITCHES[c]
        for c in (
            "pitch_type", "game_date", "release_speed", "pitcher", "batter",
            "events", "description", "zone", "des", "game_type", "stand",
            "p_throws", "home_team", "away_team", "balls", "strikes",
            "plate_x", "plate_z", "inning", "inning_topbot", "outs_when_up",
            "game_pk", "at_bat_number", "pitch_number", "pitch_name",
            "release_spin_rate",
        )
    ]
)

# Detail and summary outputs. The CSV files per roster name hold the
# columns after `name`; `pitcher` and `at_bat_number` stay in the tables so
# the output order is explicit.
DETAIL_FILE_COLUMNS = ["game_pk", "game_date", "bucket", "pitch_name"]
SUMMARY_FILE_COLUMNS = ["bucket", "pitch_name", "count", "pct"]

DETAIL_FILE = T.StructType([DETAIL_ARCHIVE[c] for c in DETAIL_FILE_COLUMNS])
SUMMARY_FILE = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("pitch_name", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("pct", T.DoubleType()),
    ]
)

# Default season window, both ends inclusive, and the game type reported on.
DEFAULT_START = dt.date(2026, 3, 1)
DEFAULT_END = dt.date(2026, 12, 31)
REGULAR_SEASON = "R"

# Situation buckets in rule priority order; the five main buckets come first.
BATTER_1 = "Batter_1"
BATTER_2 = "Batter_2"
BATTER_3 = "Batter_3"
INNING_2_LEADOFF = "Inning_2_leadoff"
INNING_3_LEADOFF = "Inning_3_leadoff"
LEADOFF_2ND_PA = "Leadoff_2nd_PA"
MAIN_BUCKETS = [BATTER_1, BATTER_2, BATTER_3, INNING_2_LEADOFF, INNING_3_LEADOFF]
ALL_BUCKETS = MAIN_BUCKETS + [LEADOFF_2ND_PA]

# Keys that order pitches; a null in any of them is a feed error.
SEQUENCE_KEYS = ["pitcher", "game_pk", "inning", "inning_topbot", "at_bat_number", "pitch_number"]
PITCH_KEY = ["pitcher", "game_pk", "at_bat_number", "pitch_number"]
PA_KEY = ["pitcher", "game_pk", "at_bat_number"]
GAME_KEY = ["pitcher", "game_pk"]
