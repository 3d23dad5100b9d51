"""Joining outputs that are split over several spellings of one pitcher's name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlens.operators.joins import broadcast_if_small
from pitchlens.plans.audits import spelling_key
from pitchlens.session import materialised
from pitchlens.sources.sinks import write_detail


def merged_spellings(archive: DataFrame, roster: DataFrame) -> DataFrame:
    """Archived detail rows under the roster's spelling: name, game_pk, game_date, bucket, pitch_name, old_name.

    A name moves to the one roster name that differs from it only in spelling
    marks; where several or none do, it stays. A run writes all of a game's
    rows, so where spellings meet in a game, its rows come from one of them:
    the one written last, then the roster's, then the first by code point.
    """
    target = (
        roster.select("name").distinct().withColumn("norm", spelling_key("name")).where("norm != ''")
        .groupBy("norm").agg(F.min("name").alias("new_name"), F.count("*").alias("names")).where("names = 1").drop("names")
    )
    names = archive.select("name").distinct().withColumn("norm", spelling_key("name"))
    moves = names.join(target, "norm", "left").select("name", F.coalesce("new_name", "name").alias("new_name"))
    moved = archive.join(broadcast_if_small(materialised(moves, "name-moves")), "name")
    game = Window.partitionBy("new_name", "game_pk").orderBy(F.col("written_at").desc(), (F.col("name") == F.col("new_name")).desc(), "name")
    kept = (
        moved.groupBy("new_name", "game_pk", "name").agg(F.max("written_at").alias("written_at"))
        .withColumn("place", F.row_number().over(game)).where("place = 1").select("new_name", "game_pk", "name")
    )
    return moved.join(kept, ["new_name", "game_pk", "name"], "left_semi").select(
        F.col("new_name").alias("name"), "game_pk", "game_date", "bucket", "pitch_name", F.col("name").alias("old_name"))


def write_merged_spellings(spark: SparkSession, archive: DataFrame, roster: DataFrame, out_root: str) -> DataFrame:
    """Write the merged detail outputs, one per name, into a new folder; return their rows.

    The new folder has no output under a spelling that was merged away, and
    those of all other names as they were. The old outputs stay where they are.
    """
    merged = materialised(merged_spellings(archive, roster), "merged-spellings")
    write_detail(merged.withColumn("at_bat_number", F.lit(None).cast("int")), out_root)
    return merged


MERGE_NAME_SPELLINGS_SQL = """
WITH roster_names AS (
  SELECT name, regexp_replace(lower(strip_accents(name)), '[^a-z]', '', 'g') AS norm FROM roster
),
targets AS (SELECT norm, min(name) AS new_name FROM roster_names WHERE norm != '' GROUP BY norm HAVING count(DISTINCT name) = 1),
moved AS (
  SELECT a.*, coalesce(t.new_name, a.name) AS new_name
  FROM detail_archive a LEFT JOIN targets t ON t.norm = regexp_replace(lower(strip_accents(a.name)), '[^a-z]', '', 'g')
),
ranked AS (
  SELECT new_name, game_pk, name,
         row_number() OVER (PARTITION BY new_name, game_pk ORDER BY max(written_at) DESC, name = new_name DESC, name) AS place
  FROM moved GROUP BY new_name, game_pk, name
)
SELECT m.new_name AS name, m.game_pk, m.game_date, m.bucket, m.pitch_name, m.name AS old_name
FROM moved m JOIN ranked r ON r.new_name = m.new_name AND r.game_pk = m.game_pk AND r.name = m.name AND r.place = 1
"""
