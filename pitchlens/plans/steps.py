"""The report's building blocks exposed as queries of their own.

Each function returns the result of one step of the first-pitch report,
computed over the whole feed (or the report's scope where stated), so a
step can be inspected and tested on its own. Sequence steps share the
(pitcher, game_pk) partitioning of `pitchlens.operators.sequence`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens import schema as S
from pitchlens.functions.labels import clean_label, lookup_name, resolve_name, with_code_names
from pitchlens.functions.shares import unrounded_share
from pitchlens.operators import sequence as seq
from pitchlens.operators.joins import broadcast_if_small
from pitchlens.plans.first_pitch import (
    FIRST_PITCH_DETAIL_SQL, SQL_RESOLVED_NAME, first_pitch_detail, sql_clean, sql_first_pitches,
)
from pitchlens.session import materialised
from pitchlens.sources.tables import labelled, pitch_scan, regular_season


# -- scans and filters -------------------------------------------------------

def scan_rostered(pitches: DataFrame, roster: DataFrame, start: dt.date = S.DEFAULT_START,
                  end: dt.date = S.DEFAULT_END) -> DataFrame:
    """Rostered pitchers' rows dated start..end (all game types)."""
    return pitch_scan(pitches, roster, start, end)


def regular_season_rows(pitches: DataFrame) -> DataFrame:
    return regular_season(pitches)


def labelled_rows(pitches: DataFrame) -> DataFrame:
    return labelled(pitches)


def roster_rows(pitches: DataFrame, roster: DataFrame) -> DataFrame:
    """Rostered pitchers' rows with the roster name first; an id under two names gives two rows."""
    names = broadcast_if_small(roster.select("pitcher", "name"))
    return pitches.join(names, "pitcher", "inner").select("name", *pitches.columns)


def started_game_rows(pitches: DataFrame) -> DataFrame:
    return seq.started_games(pitches)


def start_list(pitches: DataFrame) -> DataFrame:
    return seq.distinct_starts(pitches)


# -- sequence flags ----------------------------------------------------------

def pitch_key_flags(pitches: DataFrame) -> DataFrame:
    """Per (pitcher, game, half-inning, PA, pitch number): first_pitch, fresh, fresh_leadoff, pa_order.

    fresh is true when the key is its PA's first labelled pitch and any of
    the key's delivered rows is at 0-0.
    """
    label = seq.label_column(pitches)
    keys = ["pitcher", "game_pk", "inning", "inning_topbot", "at_bat_number", "pitch_number"]
    k = seq.by_game(seq.require_keys(pitches).groupBy(*keys).agg(
        F.max(F.col(label).isNotNull()).alias("labelled"),
        F.max(seq.is_fresh_count()).alias("any_zero_zero"),
    ))
    half = Window.partitionBy("pitcher", "game_pk", "inning", "inning_topbot").orderBy("at_bat_number")
    pa = Window.partitionBy(*S.PA_KEY)
    least = F.min(F.when(F.col("labelled"), F.col("pitch_number"))).over(pa)
    first = F.coalesce(F.col("labelled") & (F.col("pitch_number") == least), F.lit(False))
    return (
        k.withColumn("pa_order", F.dense_rank().over(half))
        .withColumn("first_pitch", first)
        .withColumn("fresh", F.col("first_pitch") & F.col("any_zero_zero"))
        .withColumn("fresh_leadoff", F.col("fresh") & (F.col("pa_order") == 1))
    )


def first_pitch_flag(pitches: DataFrame) -> DataFrame:
    return seq.first_pitch_flags(seq.require_keys(pitches))


def fresh_count_predicate(pitches: DataFrame) -> DataFrame:
    return (
        pitch_key_flags(pitches)
        .groupBy(*S.PITCH_KEY)
        .agg(F.max("fresh").alias("fresh"), F.max("fresh_leadoff").alias("fresh_leadoff"))
    )


def slot_seq(pitches: DataFrame) -> DataFrame:
    """The fresh half-inning leadoff PAs of each pitcher's game, numbered from 0."""
    game = Window.partitionBy(*S.GAME_KEY).orderBy("at_bat_number")
    leadoffs = (
        pitch_key_flags(pitches).where("fresh_leadoff")
        .groupBy(*S.PA_KEY).agg(F.min("inning").alias("inning"))
    )
    return leadoffs.withColumn("slot_seq", (F.row_number().over(game) - 1).cast("int"))


def pa_order(pitches: DataFrame) -> DataFrame:
    return seq.pa_orders(seq.require_keys(pitches))


def situation_buckets(pitches: DataFrame) -> DataFrame:
    """Every PA with a first labelled pitch and its situation label (or null), whole feed."""
    pa = seq.plate_appearances(seq.require_keys(pitches))
    return pa.where(F.col("first").isNotNull()).select(
        *S.PA_KEY, "inning", "pa_order", "bucket"
    )


def bucketed_first_pitches(pitches: DataFrame) -> DataFrame:
    return situation_buckets(pitches).where(F.col("bucket").isNotNull())


def first_per_group(pitches: DataFrame) -> DataFrame:
    """Each PA's first labelled pitch row; among repeated deliveries the newest."""
    label = seq.label_column(pitches)
    order = [F.col("pitch_number")]
    if "ingested_at" in pitches.columns:
        order.append(F.col("ingested_at").desc())
    pa = Window.partitionBy(*S.PA_KEY).orderBy(*order)
    cols = [c for c in ("pitch_number", "balls", "strikes", "pitch_type", "pitch_name", "ingested_at")
            if c in pitches.columns]
    return (
        pitches.where(F.col(label).isNotNull())
        .withColumn("__rn", F.row_number().over(pa))
        .where(F.col("__rn") == 1)
        .select(*S.PA_KEY, *cols)
    )


# -- counts, shares and ordering ----------------------------------------------

def pitch_mix_count(detail: DataFrame) -> DataFrame:
    return (
        detail.where(F.col("pitch_name").isNotNull())
        .groupBy("pitcher", "bucket", "pitch_name")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def bucket_share(detail: DataFrame) -> DataFrame:
    counts = pitch_mix_count(detail)
    total = F.sum("count").over(Window.partitionBy("pitcher", "bucket"))
    return counts.withColumn("share", unrounded_share(F.col("count"), total))


def ordered_detail(detail: DataFrame) -> DataFrame:
    """Position of each detail row in its pitcher's output: by game_date, game_pk, latest PA first.

    Computed in two levels so no task holds a whole pitcher's rows: the
    position inside a game is a window over the (pitcher, game) rows, and
    the game's offset is a running sum over one row per game.
    """
    in_game = Window.partitionBy("pitcher", "game_pk").orderBy(F.col("at_bat_number").desc())
    rows = detail.withColumn("__in_game", F.row_number().over(in_game))
    games = rows.groupBy("pitcher", "game_pk", "game_date").agg(F.count(F.lit(1)).alias("__n"))
    before = (
        Window.partitionBy("pitcher").orderBy("game_date", "game_pk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    games = games.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    out = rows.join(games.select("pitcher", "game_pk", "__offset"), ["pitcher", "game_pk"])
    return out.select(
        *[c for c in detail.columns],
        (F.col("__offset") + F.col("__in_game")).cast("int").alias("position"),
    )


def ordered_outputs(pitches: DataFrame, roster: DataFrame, codes: DataFrame) -> DataFrame:
    return ordered_detail(materialised(first_pitch_detail(pitches, roster, codes), "detail"))


# -- label functions -----------------------------------------------------------

def clean_labels(pitches: DataFrame) -> DataFrame:
    """Each distinct raw pitch name and its cleaned form."""
    raw = pitches.where(F.col("pitch_name").isNotNull()).select(F.col("pitch_name").alias("raw")).distinct()
    return raw.select("raw", clean_label("raw").alias("cleaned"))


def code_lookup(pitches: DataFrame, codes: DataFrame) -> DataFrame:
    """Each distinct pitch code and its dictionary name (the code itself when unknown).

    Codes are made distinct before the lookup, so the join sees one row per
    code however skewed the feed is.
    """
    distinct = pitches.where(F.col("pitch_type").isNotNull()).select(F.col("pitch_type").alias("code")).distinct()
    named = with_code_names(distinct, codes, code_col="code")
    return named.select("code", lookup_name("code", "dictionary_name").alias("name"))


def resolve_pitch_names(pitches: DataFrame, codes: DataFrame) -> DataFrame:
    """Each distinct (pitch_type, pitch_name) pair and its resolved display name."""
    pairs = pitches.select("pitch_type", "pitch_name").distinct()
    named = with_code_names(pairs, codes)
    return named.select(
        "pitch_type", "pitch_name", resolve_name("pitch_name", "pitch_type", "dictionary_name").alias("resolved")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PITCH_SCAN_SQL = """
SELECT * FROM pitches
WHERE game_date BETWEEN DATE '2026-03-01' AND DATE '2026-12-31'
  AND pitcher IN (SELECT pitcher FROM roster)
"""

REGULAR_SEASON_FILTER_SQL = "SELECT * FROM pitches WHERE game_type = 'R'"

LABELLED_PITCH_FILTER_SQL = "SELECT * FROM pitches WHERE pitch_name IS NOT NULL"

ROSTER_JOIN_SQL = "SELECT r.name, p.* FROM pitches p JOIN roster r ON r.pitcher = p.pitcher"

STARTED_GAMES_SEMI_JOIN_SQL = """
SELECT p.* FROM pitches p
WHERE EXISTS (SELECT 1 FROM pitches q
              WHERE q.pitcher = p.pitcher AND q.game_pk = p.game_pk AND q.inning = 1)
"""

DISTINCT_STARTS_SQL = """
SELECT pitcher, game_pk, max(game_date) AS game_date
FROM pitches WHERE inning = 1 GROUP BY pitcher, game_pk
"""

PA_ORDER_SQL = """
SELECT DISTINCT pitcher, game_pk, inning, inning_topbot, at_bat_number,
       CAST(dense_rank() OVER (PARTITION BY pitcher, game_pk, inning, inning_topbot
                               ORDER BY at_bat_number) AS INTEGER) AS pa_order
FROM pitches
"""

FIRST_PITCH_FLAG_SQL = """
WITH firsts AS (
  SELECT pitcher, game_pk, at_bat_number, min(pitch_number) AS first_number
  FROM pitches WHERE pitch_name IS NOT NULL GROUP BY pitcher, game_pk, at_bat_number
)
SELECT DISTINCT p.pitcher, p.game_pk, p.at_bat_number, p.pitch_number,
       coalesce(p.pitch_number = f.first_number, false) AS first_pitch
FROM pitches p
LEFT JOIN firsts f
  ON f.pitcher = p.pitcher AND f.game_pk = p.game_pk AND f.at_bat_number = p.at_bat_number
"""

_KEY_FLAGS_SQL = """
    ranked AS (
      SELECT *,
             dense_rank() OVER (PARTITION BY pitcher, game_pk, inning, inning_topbot
                                ORDER BY at_bat_number) AS pa_order
      FROM pitches
    ),
    firsts AS (
      SELECT pitcher, game_pk, at_bat_number, min(pitch_number) AS first_number
      FROM pitches WHERE pitch_name IS NOT NULL GROUP BY pitcher, game_pk, at_bat_number
    ),
    zero_zero AS (
      SELECT DISTINCT pitcher, game_pk, at_bat_number, pitch_number
      FROM pitches WHERE balls = 0 AND strikes = 0
    ),
    flags AS (
      SELECT r.pitcher, r.game_pk, r.at_bat_number, r.pitch_number, r.inning, r.pa_order,
             f.first_number IS NOT NULL AND z.pitch_number IS NOT NULL AS fresh
      FROM ranked r
      LEFT JOIN firsts f
        ON f.pitcher = r.pitcher AND f.game_pk = r.game_pk AND f.at_bat_number = r.at_bat_number
       AND f.first_number = r.pitch_number
      LEFT JOIN zero_zero z
        ON z.pitcher = r.pitcher AND z.game_pk = r.game_pk AND z.at_bat_number = r.at_bat_number
       AND z.pitch_number = r.pitch_number
    )"""

FRESH_COUNT_PREDICATE_SQL = f"""
WITH {_KEY_FLAGS_SQL}
SELECT pitcher, game_pk, at_bat_number, pitch_number,
       bool_or(fresh) AS fresh, bool_or(fresh AND pa_order = 1) AS fresh_leadoff
FROM flags GROUP BY pitcher, game_pk, at_bat_number, pitch_number
"""

SLOT_SEQ_SQL = f"""
WITH {_KEY_FLAGS_SQL},
    leadoffs AS (
      SELECT pitcher, game_pk, at_bat_number, min(inning) AS inning
      FROM flags WHERE fresh AND pa_order = 1 GROUP BY pitcher, game_pk, at_bat_number
    )
SELECT pitcher, game_pk, at_bat_number, inning,
       CAST(row_number() OVER (PARTITION BY pitcher, game_pk ORDER BY at_bat_number) - 1 AS INTEGER) AS slot_seq
FROM leadoffs
"""

SITUATION_BUCKET_SQL = f"""
WITH {sql_first_pitches('pitches')}
SELECT pitcher, game_pk, at_bat_number, inning, CAST(pa_order AS INTEGER) AS pa_order, bucket
FROM bucketed
"""

DROP_UNBUCKETED_SQL = f"SELECT * FROM ({SITUATION_BUCKET_SQL}) WHERE bucket IS NOT NULL"

FIRST_PER_GROUP_SQL = """
SELECT pitcher, game_pk, at_bat_number, pitch_number, balls, strikes, pitch_type, pitch_name, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY pitcher, game_pk, at_bat_number
                               ORDER BY pitch_number, ingested_at DESC) AS pick
  FROM pitches WHERE pitch_name IS NOT NULL
) WHERE pick = 1
"""

PITCH_MIX_COUNT_SQL = f"""
SELECT pitcher, bucket, pitch_name, count(*) AS count
FROM ({FIRST_PITCH_DETAIL_SQL}) d
WHERE pitch_name IS NOT NULL
GROUP BY pitcher, bucket, pitch_name
"""

BUCKET_SHARE_SQL = f"""
SELECT *, count / sum(count) OVER (PARTITION BY pitcher, bucket) * 100 AS share
FROM ({PITCH_MIX_COUNT_SQL})
"""

ORDERED_OUTPUTS_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY pitcher
                                  ORDER BY game_date, game_pk, at_bat_number DESC) AS INTEGER) AS position
FROM ({FIRST_PITCH_DETAIL_SQL})
"""

CLEAN_LABEL_SQL = f"""
SELECT DISTINCT pitch_name AS raw, {sql_clean('pitch_name')} AS cleaned
FROM pitches WHERE pitch_name IS NOT NULL
"""

CODE_LOOKUP_SQL = """
SELECT DISTINCT p.pitch_type AS code, coalesce(c.name, p.pitch_type) AS name
FROM pitches p LEFT JOIN pitch_codes c ON c.code = p.pitch_type
WHERE p.pitch_type IS NOT NULL
"""

RESOLVE_PITCH_NAME_SQL = f"""
SELECT DISTINCT b.pitch_type, b.pitch_name, {SQL_RESOLVED_NAME} AS resolved
FROM pitches b LEFT JOIN pitch_codes c ON c.code = b.pitch_type
"""
