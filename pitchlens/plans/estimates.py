"""Approximate summaries of the feed, with stated error bounds.

All of these aggregate with mergeable sketches or plain counts, so every
task pre-aggregates before the shuffle and no group is ever collected:
HyperLogLog++ for distinct batters, a quantile summary for release speeds,
and counts of (code, raw name) pairs for the league mix.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens import schema as S
from pitchlens.functions.labels import resolve_name, with_code_names
from pitchlens.plans.first_pitch import SQL_RESOLVED_NAME
from pitchlens.plans.mixes import pitch_counts_by_name
from pitchlens.sources.tables import in_date_range, regular_season


def approx_league_pitch_mix(pitches: DataFrame, codes: DataFrame, fraction: float = 1.0, seed: int = 7,
                            start: dt.date | None = S.DEFAULT_START,
                            end: dt.date | None = S.DEFAULT_END) -> DataFrame:
    """League-wide mix of all labelled regular-season pitches: estimated count and share per name.

    With `fraction` below 1, a Bernoulli sample of rows is counted and
    scaled up. The default counts every row: the scan dominates either way
    (a row sample still reads every row group), and the grouped count is a
    map-side partial aggregate over a handful of (code, name) pairs, so the
    exact answer costs what a sample does.
    """
    rows = regular_season(pitches).where(in_date_range(start, end))
    if fraction < 1.0:
        rows = rows.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = pitch_counts_by_name(rows, codes, [])
    scaled = F.round(F.col("count") / F.lit(fraction)).cast("long") if fraction < 1.0 else F.col("count")
    # One row per distinct name: a single-partition window over them is tiny.
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "pitch_name", scaled.alias("est_count"), (F.col("count") / total * F.lit(100)).alias("est_pct")
    )


def approx_distinct_batters(pitches: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null batters per pitcher (HyperLogLog++, ~1% relative error)."""
    return (
        pitches.where(F.col("batter").isNotNull())
        .groupBy("pitcher")
        .agg(F.approx_count_distinct("batter", rsd=relative_sd).cast("long").alias("distinct_batters"))
    )


def release_speed_quantiles(pitches: DataFrame, codes: DataFrame, accuracy: int = 10_000,
                            start: dt.date | None = S.DEFAULT_START,
                            end: dt.date | None = S.DEFAULT_END) -> DataFrame:
    """Per pitcher and resolved pitch name: exact n and approximate 10th, 50th, 90th percentile speeds.

    The quantile summary has rank error about n / accuracy. Names are
    resolved with a broadcast lookup of the code dictionary, so the raw
    rows are never shuffled by pitch code.
    """
    rows = regular_season(pitches).where(in_date_range(start, end) & F.col("release_speed").isNotNull())
    named = with_code_names(rows.select("pitcher", "pitch_type", "pitch_name", "release_speed"), codes)
    named = named.select(
        "pitcher", resolve_name("pitch_name", "pitch_type", "dictionary_name").alias("pitch_name"), "release_speed"
    ).where(F.col("pitch_name").isNotNull())
    q = F.percentile_approx("release_speed", [0.1, 0.5, 0.9], accuracy)
    out = named.groupBy("pitcher", "pitch_name").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return out.select("pitcher", "pitch_name", "n", *[F.col("__q")[i].alias(c) for i, c in enumerate(["p10", "p50", "p90"])])


# ---------------------------------------------------------------------------
# Exact answers (DuckDB) that the estimates are held to.

APPROX_DISTINCT_BATTERS_EXACT_SQL = """
SELECT pitcher, count(DISTINCT batter) AS distinct_batters FROM pitches WHERE batter IS NOT NULL GROUP BY pitcher
"""

APPROX_LEAGUE_PITCH_MIX_EXACT_SQL = f"""
SELECT pitch_name, count(*) AS est_count, count(*) / sum(count(*)) OVER () * 100 AS est_pct
FROM (
  SELECT {SQL_RESOLVED_NAME} AS pitch_name
  FROM pitches b LEFT JOIN pitch_codes c ON c.code = b.pitch_type
  WHERE b.game_type = 'R' AND b.game_date BETWEEN DATE '2026-03-01' AND DATE '2026-12-31'
) WHERE pitch_name IS NOT NULL
GROUP BY pitch_name
"""

RELEASE_SPEED_RANKS_SQL = f"""
SELECT b.pitcher, {SQL_RESOLVED_NAME} AS pitch_name, b.release_speed
FROM pitches b LEFT JOIN pitch_codes c ON c.code = b.pitch_type
WHERE b.game_type = 'R' AND b.game_date BETWEEN DATE '2026-03-01' AND DATE '2026-12-31'
  AND b.release_speed IS NOT NULL AND {SQL_RESOLVED_NAME} IS NOT NULL
"""
