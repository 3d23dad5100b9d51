"""Scans of the landed tables with declared schemas.

Each reader takes the folder holding the tables and reads
``<folder>/<table>.parquet`` with the schema from `pitchlens.schema`. A
declared schema means no inference pass and column pruning straight into
the Parquet reader; filters on the result are pushed into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlens import schema as S
from pitchlens.operators.joins import restrict_to_roster


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder, table))


def read_pitches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pitches", S.PITCHES)


def read_roster(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "roster", S.ROSTER)


def read_pitch_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pitch_codes", S.PITCH_CODES)


def read_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pitch_extracts", S.PITCH_EXTRACTS)


def read_detail_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "detail_archive", S.DETAIL_ARCHIVE)


def in_date_range(start: dt.date | None = S.DEFAULT_START, end: dt.date | None = S.DEFAULT_END,
                  column: str = "game_date"):
    """game_date between start and end, both inclusive; a None bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end))
    return cond


def regular_season(pitches: DataFrame, game_type: str = S.REGULAR_SEASON) -> DataFrame:
    """Rows whose game_type equals `game_type` exactly (null and other case dropped)."""
    return pitches.where(F.col("game_type") == F.lit(game_type))


def labelled(pitches: DataFrame, label: str | None = None) -> DataFrame:
    """Rows with a pitch label: pitch_name not null (blank counts), or
    pitch_type when the feed has no pitch_name column."""
    label = label or ("pitch_name" if "pitch_name" in pitches.columns else "pitch_type")
    return pitches.where(F.col(label).isNotNull())


def pitch_scan(pitches: DataFrame, roster: DataFrame, start: dt.date | None = S.DEFAULT_START,
               end: dt.date | None = S.DEFAULT_END) -> DataFrame:
    """Landed pitches of rostered pitchers with game_date in [start, end].

    The date bounds reach the Parquet scan as pushed filters; the roster is
    a broadcast semi-join when its size allows.
    """
    return restrict_to_roster(pitches.where(in_date_range(start, end)), roster)
