"""Season runs against an output store of per-name detail and summary folders.

A run computes the detail once, materialises it in the shared folder,
and writes both outputs from that copy: detail first, then the summary
built from the same rows. Both writes replace only the names that have new
detail rows, so names without new rows (off the roster, other spellings,
pitchers with no games) keep their outputs. Rerunning with the same input
rewrites the same files, so a run stopped at any point is finished by
running it again; a name's two outputs agree once a run completes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens import schema as S
from pitchlens.operators.joins import broadcast_if_small
from pitchlens.plans.audits import summary_replay
from pitchlens.plans.first_pitch import (
    FIRST_PITCH_DETAIL_SQL, FIRST_PITCH_SUMMARY_SQL, first_pitch_detail, sql_mix, summary_from_detail,
)
from pitchlens.session import materialised
from pitchlens.sources.tables import in_date_range
from pitchlens.sources.sinks import (
    materialize, read_detail, read_summary, write_detail, write_summary,
)


def detail_root(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/detail"


def summary_root(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/summary"


def write_report(spark: SparkSession, detail: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Write detail and summary outputs of the names in `detail`; return the rows of both.

    The detail is materialised once and both outputs are written from it.
    """
    detail = materialize(spark, detail, "detail")
    write_detail(detail, detail_root(out_root))
    summary = materialize(spark, summary_from_detail(detail), "summary")
    # A name whose pitches all lack a name has no summary; a blank line takes the place of an earlier one.
    blank = detail.select("name").distinct().join(summary, "name", "left_anti")
    write_summary(summary.unionByName(blank, allowMissingColumns=True), summary_root(out_root))
    return detail, summary


def write_outputs(spark: SparkSession, detail: DataFrame, out_root: str) -> DataFrame:
    """Write both outputs of the names in `detail`; return the summary rows."""
    return write_report(spark, detail, out_root)[1]


def seed_outputs(archive: DataFrame, out_root: str) -> None:
    """Lay an archived detail table out as the output store: detail folders and
    the summaries their rows imply."""
    write_detail(archive.withColumn("at_bat_number", F.lit(None).cast("int")), detail_root(out_root))
    write_summary(summary_replay(archive), summary_root(out_root))


def season_run(spark: SparkSession, pitches: DataFrame, roster: DataFrame, codes: DataFrame, out_root: str,
               start: dt.date | None = S.DEFAULT_START, end: dt.date | None = S.DEFAULT_END) -> DataFrame:
    """Run the report for the season and refresh the outputs of the names with detail rows."""
    return write_outputs(spark, first_pitch_detail(pitches, roster, codes, start, end), out_root)


def season_report(spark: SparkSession, pitches: DataFrame, roster: DataFrame, codes: DataFrame, out_root: str,
                  start: dt.date = S.DEFAULT_START, end: dt.date = S.DEFAULT_END) -> DataFrame:
    """Run the season and say what became of each roster entry.

    One row per entry: its outcome (`no_pitches`, `no_starts`,
    `no_first_pitches` or `written`) and how many detail rows and named
    pitches its outputs in the folder hold.
    """
    detail, _ = write_report(spark, first_pitch_detail(pitches, roster, codes, start, end), out_root)
    written = broadcast_if_small(detail.select("name").distinct())
    starts = (F.col("game_type") == S.REGULAR_SEASON) & (F.col("inning") == 1)
    seen = (
        pitches.where(in_date_range(start, end)).groupBy("pitcher")
        .agg(F.max(F.coalesce(starts, F.lit(False))).alias("has_start"))
    )
    # The folder may also hold outputs of earlier runs.
    rows = read_detail(spark, detail_root(out_root)).join(written, "name", "left_semi").groupBy("name").agg(F.count(F.lit(1)).alias("detail_rows"))
    named = read_summary(spark, summary_root(out_root)).join(written, "name", "left_semi").groupBy("name").agg(F.sum("count").alias("named_rows"))
    outcome = (
        F.when(F.col("has_start").isNull(), "no_pitches").when(~F.col("has_start"), "no_starts")
        .when(F.coalesce("detail_rows", F.lit(0)) == 0, "no_first_pitches").otherwise("written")
    )
    return (
        roster.join(seen, "pitcher", "left").join(rows, "name", "left").join(named, "name", "left")
        .select("name", "pitcher", outcome.alias("outcome"), F.coalesce("detail_rows", F.lit(0)).alias("detail_rows"),
                F.coalesce("named_rows", F.lit(0)).alias("named_rows"))
    )


def refresh_archive(spark: SparkSession, archive: DataFrame, pitches: DataFrame, roster: DataFrame,
                    codes: DataFrame, out_root: str) -> DataFrame:
    """Seed the store from an archive, run the season, and return the detail state after it."""
    seed_outputs(archive, out_root)
    season_run(spark, pitches, roster, codes, out_root)
    return read_detail(spark, detail_root(out_root)).drop("position")


def season_refresh(spark: SparkSession, archive: DataFrame, pitches: DataFrame, roster: DataFrame,
                   codes: DataFrame, out_root: str) -> DataFrame:
    """Seed the store from an archive, run the season, and return the summary state after it."""
    seed_outputs(archive, out_root)
    season_run(spark, pitches, roster, codes, out_root)
    return read_summary(spark, summary_root(out_root)).drop("position")


def affected_roster(pitches: DataFrame, roster: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Roster entries whose pitcher received at least one row strictly after `cutoff`."""
    # A literal without time zone, like ingested_at, so the session zone never shifts the cutoff.
    bound = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    touched = materialised(pitches.where(F.col("ingested_at") > bound).select("pitcher").distinct(), "touched-pitchers")
    return roster.join(broadcast_if_small(touched), "pitcher", "left_semi")


DEFAULT_CUTOFF = dt.datetime(2026, 6, 1)


def incremental_refresh(spark: SparkSession, pitches: DataFrame, roster: DataFrame, codes: DataFrame,
                        out_root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Recompute and replace the outputs of rostered pitchers with rows delivered after `cutoff`.

    Each affected pitcher is recomputed over all of their rows, old and new,
    so the result does not depend on how the rows arrived. Returns their
    summary rows.
    """
    affected = affected_roster(pitches, roster, cutoff)
    return write_outputs(spark, first_pitch_detail(pitches, affected, codes), out_root)


def read_back_summary(spark: SparkSession, out_root: str, roster: DataFrame) -> DataFrame:
    """Summary outputs read back with each name's pitcher id."""
    s = read_summary(spark, summary_root(out_root)).drop("position")
    ids = broadcast_if_small(roster.select("name", "pitcher"))
    return s.join(ids, "name").select("pitcher", "name", "bucket", "pitch_name", "count", "pct")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

DETAIL_CSV_SINK_SQL = f"""
SELECT name,
       CAST(row_number() OVER (PARTITION BY name ORDER BY game_date, game_pk, at_bat_number DESC) AS INTEGER)
         AS position,
       game_pk, game_date, bucket, pitch_name
FROM ({FIRST_PITCH_DETAIL_SQL})
"""

SUMMARY_CSV_SINK_SQL = f"""
SELECT name,
       CAST(row_number() OVER (PARTITION BY name ORDER BY bucket, pitch_name) AS INTEGER) AS position,
       bucket, pitch_name, count, pct
FROM ({FIRST_PITCH_SUMMARY_SQL})
"""

PARTITION_REFRESH_SQL = f"""
WITH new AS (SELECT name, game_pk, game_date, bucket, pitch_name FROM ({FIRST_PITCH_DETAIL_SQL}))
SELECT * FROM new
UNION ALL
SELECT name, game_pk, game_date, bucket, pitch_name FROM detail_archive
WHERE name NOT IN (SELECT name FROM new)
"""

SEASON_REFRESH_SQL = sql_mix(PARTITION_REFRESH_SQL, "name, bucket", "pitch_name")

INCREMENTAL_FIRST_PITCH_REFRESH_SQL = f"""
SELECT * FROM ({FIRST_PITCH_SUMMARY_SQL})
WHERE pitcher IN (SELECT pitcher FROM pitches WHERE ingested_at > TIMESTAMP '2026-06-01 00:00:00')
"""
