"""Pitch-mix analyses built on the first-pitch rules.

Each mix counts pitch names per group and gives each count its half-even
rounded share of the group, leaving null names out of both. The groups
differ: league-wide buckets, batter side, season, the next pitch after the
first, times through the order, every half-inning leadoff, relief entries,
and all pitches as a baseline.

All of them start from the same scoped, (pitcher, game_pk)-partitioned
pitches as the report, so the per-PA work never shuffles again; the later
shuffles move counted rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens import schema as S
from pitchlens.functions.labels import lookup_name, resolve_name, with_code_names
from pitchlens.functions.shares import counts_with_pct, round_pct, unrounded_share
from pitchlens.operators.joins import restrict_to_roster, validated_roster
from pitchlens.operators.sequence import label_column, plate_appearances
from pitchlens.plans.first_pitch import (
    FIRST_PITCH_DETAIL_SQL, DETAIL_PROJECTION_SQL, SQL_RESOLVED_NAME, detail_projection,
    first_pitch_detail, scoped_pitches, sql_detail, sql_first_pitches, sql_mix, sql_scope,
    with_first_name,
)
from pitchlens.sources.tables import in_date_range, regular_season


def _mix(rows: DataFrame, group: list[str], value: str = "pitch_name", out: str | None = None) -> DataFrame:
    out = out or value
    return counts_with_pct(rows, group, value, out).select(*group, out, "count", "pct")


def labelled_positions(scoped: DataFrame, upto: int = 2, label: str | None = None) -> DataFrame:
    """Each PA's first `upto` labelled pitches, one row per (PA, position).

    Position n is the n-th distinct pitch_number with a label. Repeated
    deliveries of a pitch count once, the newest winning. Dense rank with a
    bound is planned as a group limit before the window.
    """
    label = label or label_column(scoped)
    pa = Window.partitionBy(*S.PA_KEY).orderBy("pitch_number")
    newest = F.col("ingested_at") if "ingested_at" in scoped.columns else F.lit(None).cast("timestamp_ntz")
    ranked = (
        scoped.where(F.col(label).isNotNull())
        .withColumn("position", F.dense_rank().over(pa))
        .where(F.col("position") <= upto)
    )
    fields = [newest.alias("ingested_at"), F.col("pitch_type")]
    if "pitch_name" in scoped.columns:
        fields.append(F.col("pitch_name"))
    return ranked.groupBy(*S.PA_KEY, "position").agg(F.max(F.struct(*fields)).alias("pick"))


def _named_positions(positions: DataFrame, codes: DataFrame, label: str) -> DataFrame:
    named = with_code_names(positions.withColumn("__code", F.col("pick.pitch_type")), codes, code_col="__code")
    if label == "pitch_name":
        name = resolve_name(F.col("pick.pitch_name"), F.col("pick.pitch_type"), F.col("dictionary_name"))
    else:
        name = lookup_name(F.col("pick.pitch_type"), F.col("dictionary_name"))
    return named.select(*S.PA_KEY, "position", name.alias("name"))


def league_first_pitch_mix(pitches: DataFrame, codes: DataFrame) -> DataFrame:
    """First-pitch mix by bucket across every pitcher, rostered or not."""
    return _mix(detail_projection(pitches, codes), ["bucket"])


def top_first_pitches(pitches: DataFrame, codes: DataFrame, k: int = 3) -> DataFrame:
    """Per bucket, the k most common first-pitch names league-wide (ties by name)."""
    counts = (
        detail_projection(pitches, codes).where(F.col("pitch_name").isNotNull())
        .groupBy("bucket", "pitch_name").agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("bucket").orderBy(F.col("count").desc(), F.col("pitch_name"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("bucket", "rank", "pitch_name", "count")


def first_pitch_mix_by_stand(pitches: DataFrame, roster: DataFrame, codes: DataFrame) -> DataFrame:
    """Per rostered pitcher, first-pitch mix by bucket and batter side (null side is a group)."""
    detail = first_pitch_detail(pitches, roster, codes, carry=("stand",))
    return _mix(detail, ["pitcher", "bucket", "stand"])


def first_pitch_mix_by_season(pitches: DataFrame, roster: DataFrame, codes: DataFrame) -> DataFrame:
    """Per rostered pitcher, first-pitch mix by bucket for every season in the feed."""
    detail = first_pitch_detail(pitches, roster, codes, start=None, end=None)
    return _mix(detail.withColumn("season", F.year("game_date")), ["pitcher", "season", "bucket"])


def second_pitch_mix(pitches: DataFrame, roster: DataFrame, codes: DataFrame) -> DataFrame:
    """Per rostered pitcher and bucket, the mix of the next labelled pitch after the first."""
    label = label_column(pitches)
    detail = first_pitch_detail(pitches, roster, codes)
    seconds = _named_positions(
        labelled_positions(scoped_pitches(pitches, validated_roster(roster)), 2, label).where("position = 2"),
        codes, label,
    )
    seconds = seconds.withColumnRenamed("name", "next_pitch_name")
    joined = detail.join(seconds, S.PA_KEY).select("pitcher", "bucket", "next_pitch_name")
    return _mix(joined, ["pitcher", "bucket"], "next_pitch_name")


def first_to_second_transitions(pitches: DataFrame, roster: DataFrame, codes: DataFrame) -> DataFrame:
    """Per rostered pitcher, how often each first-pitch name is followed by each second-pitch name."""
    label = label_column(pitches)
    named = _named_positions(labelled_positions(scoped_pitches(pitches, roster), 2, label), codes, label)
    pairs = named.groupBy(*S.PA_KEY).agg(
        F.max(F.when(F.col("position") == 1, F.col("name"))).alias("first_name"),
        F.max(F.when(F.col("position") == 2, F.col("name"))).alias("second_name"),
    ).where(F.col("first_name").isNotNull())
    return _mix(pairs, ["pitcher", "first_name"], "second_name")


def _rostered_pas(pitches: DataFrame, roster: DataFrame, per_pa: tuple[str, ...] = ()) -> tuple[DataFrame, str]:
    label = label_column(pitches)
    return plate_appearances(scoped_pitches(pitches, roster), label, per_pa=per_pa), label


def times_through_order_mix(pitches: DataFrame, roster: DataFrame, codes: DataFrame,
                            cap: int = 3) -> DataFrame:
    """Per rostered pitcher in starts, the 0-0 first-pitch mix by times the batter has been faced.

    times_faced counts the batter's PAs against the pitcher in the game up
    to this one; values above `cap` count as `cap`.
    """
    pa, label = _rostered_pas(pitches, roster, per_pa=("batter",))
    seen = Window.partitionBy("pitcher", "game_pk", "batter").orderBy("at_bat_number")
    rows = (
        pa.where("started")
        .withColumn("times_faced", F.least(F.dense_rank().over(seen), F.lit(cap)).cast("int"))
        .where("fresh")
    )
    return _mix(with_first_name(rows, codes, label), ["pitcher", "times_faced"])


def half_inning_leadoff_mix(pitches: DataFrame, roster: DataFrame, codes: DataFrame) -> DataFrame:
    """Per rostered pitcher, the 0-0 first-pitch mix to the first batter of each inning, in starts."""
    pa, label = _rostered_pas(pitches, roster)
    rows = pa.where(F.col("started") & F.col("fresh_leadoff"))
    return _mix(with_first_name(rows, codes, label), ["pitcher", "inning"])


def game_first_pitch(pitches: DataFrame, codes: DataFrame) -> DataFrame:
    """The first labelled pitch each pitcher threw in each start (every pitcher)."""
    label = label_column(pitches)
    pa = plate_appearances(scoped_pitches(pitches), label)
    game = Window.partitionBy(*S.GAME_KEY).orderBy("at_bat_number")
    firsts = (
        pa.where(F.col("started") & F.col("first").isNotNull())
        .withColumn("__rn", F.row_number().over(game))
        .where(F.col("__rn") == 1)
    )
    return with_first_name(firsts, codes, label).select(
        "pitcher", "game_pk", F.col("first.game_date").alias("game_date"), "inning", "at_bat_number",
        F.col("first.balls").alias("balls"), F.col("first.strikes").alias("strikes"), "pitch_name",
    )


def relief_entry_first_pitch_mix(pitches: DataFrame, roster: DataFrame, codes: DataFrame) -> DataFrame:
    """Per rostered pitcher, the mix of the first labelled pitch of the entry PA in games not started."""
    pa, label = _rostered_pas(pitches, roster)
    game = Window.partitionBy(*S.GAME_KEY)
    entries = (
        pa.where(~F.col("started"))
        .withColumn("__entry", F.min("at_bat_number").over(game))
        .where((F.col("at_bat_number") == F.col("__entry")) & F.col("first").isNotNull())
    )
    return _mix(with_first_name(entries, codes, label), ["pitcher"])


def pitch_counts_by_name(pitches: DataFrame, codes: DataFrame, group: list[str]) -> DataFrame:
    """Rows per (group, resolved name), null names left out, repeated rows counted.

    Counts are taken per (group, code, raw name) first, a map-side partial
    aggregate, and names are resolved on those few rows: the code lookup
    never sees the raw feed, where one code can hold a third of all rows.
    """
    raw = pitches.groupBy(*group, "pitch_type", "pitch_name").agg(F.count(F.lit(1)).alias("__rows"))
    named = with_code_names(raw, codes)
    resolved = named.select(
        *group, resolve_name("pitch_name", "pitch_type", "dictionary_name").alias("pitch_name"), "__rows"
    ).where(F.col("pitch_name").isNotNull())
    return resolved.groupBy(*group, "pitch_name").agg(F.sum("__rows").cast("long").alias("count"))


def overall_pitch_mix(pitches: DataFrame, roster: DataFrame, codes: DataFrame,
                      start: dt.date | None = S.DEFAULT_START, end: dt.date | None = S.DEFAULT_END) -> DataFrame:
    """Per rostered pitcher, the mix of all labelled regular-season pitches."""
    scoped = restrict_to_roster(regular_season(pitches).where(in_date_range(start, end)), roster)
    counts = pitch_counts_by_name(scoped, codes, ["pitcher"])
    return counts_with_pct(counts, ["pitcher"], "pitch_name", weight="count").select(
        "pitcher", "pitch_name", "count", "pct")


def first_pitch_vs_overall(pitches: DataFrame, roster: DataFrame, codes: DataFrame) -> DataFrame:
    """Per rostered pitcher and name: share among first pitches minus share among all pitches."""
    first = counts_with_pct(first_pitch_detail(pitches, roster, codes), ["pitcher"], "pitch_name",
                            rounded=False, pct_col="first_share").select("pitcher", "pitch_name", "first_share")
    scoped = restrict_to_roster(regular_season(pitches).where(in_date_range()), roster)
    overall = counts_with_pct(pitch_counts_by_name(scoped, codes, ["pitcher"]), ["pitcher"], "pitch_name",
                              rounded=False, pct_col="overall_share", weight="count").select(
        "pitcher", "pitch_name", "overall_share")
    pitcher = Window.partitionBy("pitcher")
    joined = (
        first.join(overall, ["pitcher", "pitch_name"], "full")
        .withColumn("__sides", F.least(F.count("first_share").over(pitcher), F.count("overall_share").over(pitcher)))
        .where("__sides > 0")
    )
    fs = F.coalesce(F.col("first_share"), F.lit(0.0))
    os_ = F.coalesce(F.col("overall_share"), F.lit(0.0))
    return joined.select("pitcher", "pitch_name", fs.alias("first_share"), os_.alias("overall_share"),
                         (fs - os_).alias("diff"))


#: Standard errors either side of a share in its 95% interval.
Z = 1.96


def predictability_ranking(pitches: DataFrame, roster: DataFrame, codes: DataFrame) -> DataFrame:
    """Per bucket, rostered pitchers ranked by how sure their commonest first pitch is.

    They are ranked by the lower end of the share's 95% Wilson interval, so that
    a pitcher seen once does not lead with a share of 100%. Equal ends share a rank.
    """
    counts = (
        first_pitch_detail(pitches, roster, codes).where("pitch_name IS NOT NULL")
        .groupBy("bucket", "pitcher", "name", "pitch_name").agg(F.count(F.lit(1)).alias("count"))
    )
    usual = counts.groupBy("bucket", "pitcher", "name").agg(
        F.min_by("pitch_name", F.struct(-F.col("count"), F.col("pitch_name"))).alias("pitch_name"),
        F.sum("count").alias("n"), F.max("count").alias("most"),
    )
    share, n = F.col("share"), F.col("n")
    spread = Z * F.sqrt(share * (1 - share) / n + Z * Z / (4 * n * n))
    low = (share + Z * Z / (2 * n) - spread) / (1 + Z * Z / n)
    ranked = usual.withColumn("share", F.col("most") / n).withColumn("low", low)
    rank = F.rank().over(Window.partitionBy("bucket").orderBy(F.col("low").desc()))
    return ranked.select("bucket", rank.alias("rank"), "pitcher", "name", "pitch_name", "n", "share", "low")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _sql_positions(scope_cte: str) -> str:
    """CTE `positions`: each PA's first two labelled pitches, names resolved."""
    return f"""
WITH {scope_cte},
labelled AS (
  SELECT *, dense_rank() OVER (PARTITION BY pitcher, game_pk, at_bat_number ORDER BY pitch_number) AS position
  FROM scope WHERE pitch_name IS NOT NULL
),
picked AS (
  SELECT *, row_number() OVER (PARTITION BY pitcher, game_pk, at_bat_number, position
                               ORDER BY ingested_at DESC NULLS LAST, pitch_type DESC NULLS LAST,
                                        pitch_name DESC NULLS LAST) AS pick
  FROM labelled WHERE position <= 2
),
positions AS (
  SELECT b.pitcher, b.game_pk, b.at_bat_number, b.position, {SQL_RESOLVED_NAME} AS name
  FROM picked b LEFT JOIN pitch_codes c ON c.code = b.pitch_type
  WHERE b.pick = 1
)"""


LEAGUE_FIRST_PITCH_MIX_SQL = sql_mix(DETAIL_PROJECTION_SQL, "bucket", "pitch_name")

TOP_FIRST_PITCHES_SQL = f"""
SELECT bucket, CAST(rank AS INTEGER) AS rank, pitch_name, count FROM (
  SELECT bucket, pitch_name, count(*) AS count,
         row_number() OVER (PARTITION BY bucket ORDER BY count(*) DESC, pitch_name) AS rank
  FROM ({DETAIL_PROJECTION_SQL}) d
  WHERE pitch_name IS NOT NULL
  GROUP BY bucket, pitch_name
) WHERE rank <= 3
"""

FIRST_PITCH_MIX_BY_STAND_SQL = sql_mix(sql_detail(extra=", b.stand"), "pitcher, bucket, stand", "pitch_name")

FIRST_PITCH_MIX_BY_SEASON_SQL = sql_mix(
    f"SELECT *, CAST(year(game_date) AS INTEGER) AS season FROM ({sql_detail(dated=False)})",
    "pitcher, season, bucket", "pitch_name",
)

SECOND_PITCH_MIX_SQL = f"""
{_sql_positions(sql_scope())},
detail AS ({FIRST_PITCH_DETAIL_SQL}),
joined AS (
  SELECT d.pitcher, d.bucket, p.name AS next_pitch_name
  FROM detail d JOIN positions p
    ON p.pitcher = d.pitcher AND p.game_pk = d.game_pk AND p.at_bat_number = d.at_bat_number
   AND p.position = 2
)
{sql_mix('SELECT * FROM joined', 'pitcher, bucket', 'next_pitch_name')}
"""

FIRST_TO_SECOND_TRANSITIONS_SQL = f"""
{_sql_positions(sql_scope())},
pairs AS (
  SELECT f.pitcher, f.name AS first_name, s.name AS second_name
  FROM positions f JOIN positions s
    ON s.pitcher = f.pitcher AND s.game_pk = f.game_pk AND s.at_bat_number = f.at_bat_number
  WHERE f.position = 1 AND s.position = 2 AND f.name IS NOT NULL
)
{sql_mix('SELECT * FROM pairs', 'pitcher, first_name', 'second_name')}
"""

_SQL_ROSTERED_FIRSTS = f"""
WITH {sql_scope()},
{sql_first_pitches('scope')},
named AS (
  SELECT b.*, {SQL_RESOLVED_NAME} AS resolved,
         (b.pitcher, b.game_pk) IN (SELECT (pitcher, game_pk) FROM starts) AS started
  FROM bucketed b LEFT JOIN pitch_codes c ON c.code = b.pitch_type
)"""

TIMES_THROUGH_ORDER_MIX_SQL = f"""
{_SQL_ROSTERED_FIRSTS},
pas AS (
  SELECT DISTINCT pitcher, game_pk, batter, at_bat_number FROM scope
),
faced AS (
  SELECT pitcher, game_pk, at_bat_number,
         CAST(least(row_number() OVER (PARTITION BY pitcher, game_pk, batter ORDER BY at_bat_number), 3)
              AS INTEGER) AS times_faced
  FROM pas
),
rows AS (
  SELECT n.pitcher, f.times_faced, n.resolved AS pitch_name
  FROM named n JOIN faced f
    ON f.pitcher = n.pitcher AND f.game_pk = n.game_pk AND f.at_bat_number = n.at_bat_number
  WHERE n.started AND n.fresh
)
{sql_mix('SELECT * FROM rows', 'pitcher, times_faced', 'pitch_name')}
"""

HALF_INNING_LEADOFF_MIX_SQL = f"""
{_SQL_ROSTERED_FIRSTS},
rows AS (SELECT pitcher, inning, resolved AS pitch_name FROM named WHERE started AND fresh_leadoff)
{sql_mix('SELECT * FROM rows', 'pitcher, inning', 'pitch_name')}
"""

RELIEF_ENTRY_FIRST_PITCH_MIX_SQL = f"""
{_SQL_ROSTERED_FIRSTS},
entries AS (
  SELECT pitcher, game_pk, min(at_bat_number) AS entry FROM scope
  WHERE (pitcher, game_pk) NOT IN (SELECT (pitcher, game_pk) FROM starts)
  GROUP BY pitcher, game_pk
),
rows AS (
  SELECT n.pitcher, n.resolved AS pitch_name
  FROM named n JOIN entries e
    ON e.pitcher = n.pitcher AND e.game_pk = n.game_pk AND e.entry = n.at_bat_number
)
{sql_mix('SELECT * FROM rows', 'pitcher', 'pitch_name')}
"""

GAME_FIRST_PITCH_SQL = f"""
WITH {sql_scope(rostered=False)},
{sql_first_pitches('scope')},
ordered AS (
  SELECT b.*, {SQL_RESOLVED_NAME} AS resolved,
         row_number() OVER (PARTITION BY b.pitcher, b.game_pk ORDER BY b.at_bat_number) AS k
  FROM bucketed b
  JOIN starts st ON st.pitcher = b.pitcher AND st.game_pk = b.game_pk
  LEFT JOIN pitch_codes c ON c.code = b.pitch_type
)
SELECT pitcher, game_pk, game_date, inning, at_bat_number, balls, strikes, resolved AS pitch_name
FROM ordered WHERE k = 1
"""

_SQL_OVERALL_ROWS = f"""
SELECT b.pitcher, {SQL_RESOLVED_NAME} AS pitch_name
FROM pitches b LEFT JOIN pitch_codes c ON c.code = b.pitch_type
WHERE b.game_type = 'R' AND b.game_date BETWEEN DATE '2026-03-01' AND DATE '2026-12-31'
  AND b.pitcher IN (SELECT pitcher FROM roster)
"""

OVERALL_PITCH_MIX_SQL = sql_mix(_SQL_OVERALL_ROWS, "pitcher", "pitch_name")

FIRST_PITCH_VS_OVERALL_SQL = f"""
WITH firsts AS (
  SELECT pitcher, pitch_name, count(*) / sum(count(*)) OVER (PARTITION BY pitcher) * 100 AS first_share
  FROM ({FIRST_PITCH_DETAIL_SQL}) WHERE pitch_name IS NOT NULL GROUP BY pitcher, pitch_name
),
overall AS (
  SELECT pitcher, pitch_name, count(*) / sum(count(*)) OVER (PARTITION BY pitcher) * 100 AS overall_share
  FROM ({_SQL_OVERALL_ROWS}) WHERE pitch_name IS NOT NULL GROUP BY pitcher, pitch_name
)
SELECT coalesce(f.pitcher, o.pitcher) AS pitcher, coalesce(f.pitch_name, o.pitch_name) AS pitch_name,
       coalesce(f.first_share, 0) AS first_share, coalesce(o.overall_share, 0) AS overall_share,
       coalesce(f.first_share, 0) - coalesce(o.overall_share, 0) AS diff
FROM firsts f FULL JOIN overall o ON o.pitcher = f.pitcher AND o.pitch_name = f.pitch_name
WHERE coalesce(f.pitcher, o.pitcher) IN (SELECT pitcher FROM firsts)
  AND coalesce(f.pitcher, o.pitcher) IN (SELECT pitcher FROM overall)
"""


# -- first-pitch strikes ------------------------------------------------------------

# Pitch results that are not strikes: everything else (called or swinging
# strikes, fouls, balls put in play) counts as a first-pitch strike.
NON_STRIKE_RESULTS = ["ball", "blocked_ball", "automatic_ball", "intent_ball", "pitchout", "hit_by_pitch"]


def first_pitch_strike_rate(pitches: DataFrame, roster: DataFrame, codes: DataFrame) -> DataFrame:
    """Per rostered pitcher and bucket: first pitches, how many were strikes, and the half-even share.

    Uses the result (`description`) of the first pitch's row; a null result
    is left out of both counts.
    """
    detail = first_pitch_detail(pitches, roster, codes, carry=("description",)).where(
        F.col("description").isNotNull())
    strike = (~F.col("description").isin(*NON_STRIKE_RESULTS)).cast("long")
    out = detail.groupBy("pitcher", "name", "bucket").agg(
        F.count(F.lit(1)).alias("pitches"), F.sum(strike).alias("strikes"))
    return out.withColumn("strike_pct", round_pct(unrounded_share(F.col("strikes"), F.col("pitches"))))


FIRST_PITCH_STRIKE_RATE_SQL = f"""
SELECT pitcher, name, bucket, count(*) AS pitches,
       CAST(sum(CASE WHEN description IN ({', '.join(repr(d) for d in NON_STRIKE_RESULTS)}) THEN 0 ELSE 1 END)
            AS BIGINT) AS strikes,
       round_even(sum(CASE WHEN description IN ({', '.join(repr(d) for d in NON_STRIKE_RESULTS)}) THEN 0 ELSE 1 END)
                  / count(*) * 100 * 10, 0) / 10 AS strike_pct
FROM ({sql_detail(extra=", b.description")})
WHERE description IS NOT NULL
GROUP BY pitcher, name, bucket
"""
