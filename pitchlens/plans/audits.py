"""Audits of the feed, the roster and earlier outputs.

Coverage (who gets output, which buckets each start has), label gaps,
dictionary gaps, repeated and re-delivered pitches, late arrivals, number
gaps, shared games, and the consistency of archived outputs. Group sizes
in `collect_set`/`collect_list` are bounded by the domain (six buckets per
start, the pitchers of one game, the pitches of one PA); everything else is
a plain partial aggregate.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlens import schema as S
from pitchlens.functions.shipping import ship_by_value
from pitchlens.functions.labels import clean_label, resolve_name, with_code_names
from pitchlens.functions.shares import counts_with_pct
from pitchlens.operators.joins import broadcast_if_small, validated_roster
from pitchlens.operators.sequence import label_column, plate_appearances
from pitchlens.plans.first_pitch import (
    FIRST_PITCH_DETAIL_SQL, FIRST_PITCH_SUMMARY_SQL, detail_projection,
    first_pitch_detail, first_pitch_summary, scoped_pitches, sql_clean, sql_first_pitches, sql_mix, sql_scope,
)


# -- coverage --------------------------------------------------------------------

def _rostered_games(pitches: DataFrame, roster: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per rostered pitcher's game in scope: started, and whether it has detail rows."""
    label = label_column(pitches)
    roster = validated_roster(roster)
    pa = plate_appearances(scoped_pitches(pitches, roster), label)
    return pa.groupBy(*S.GAME_KEY).agg(
        F.max("game_date").alias("game_date"),
        F.max("started").alias("started"),
        F.max(F.col("started") & F.col("bucket").isNotNull() & F.col("first").isNotNull()).alias("bucketed"),
        F.array_sort(F.collect_set(F.when(F.col("started"), F.col("bucket")))).alias("buckets"),
    )


def start_counts(pitches: DataFrame, roster: DataFrame, codes: DataFrame) -> DataFrame:
    """Per roster entry: games, starts and starts with detail rows in scope (zeros included)."""
    games = _rostered_games(pitches, roster, codes)
    per_pitcher = games.groupBy("pitcher").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.col("started").cast("long")).alias("starts"),
        F.sum(F.col("bucketed").cast("long")).alias("bucketed_starts"),
    )
    out = broadcast_if_small(validated_roster(roster)).join(per_pitcher, "pitcher", "left")
    return out.select(
        "name", "pitcher",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("games", "starts", "bucketed_starts")],
    )


def bucket_coverage(pitches: DataFrame, roster: DataFrame, codes: DataFrame) -> DataFrame:
    """Per rostered start: the sorted distinct buckets found, and whether all five main ones are."""
    starts = _rostered_games(pitches, roster, codes).where("started")
    main = F.array(*[F.lit(b) for b in S.MAIN_BUCKETS])
    return starts.select(
        "pitcher", "game_pk", "game_date", "buckets",
        (F.size(F.array_except(main, F.col("buckets"))) == 0).alias("all_five"),
    )


def incomplete_starts(pitches: DataFrame, roster: DataFrame, codes: DataFrame) -> DataFrame:
    """Rostered starts lacking a main bucket, with the missing ones in rule order."""
    cov = bucket_coverage(pitches, roster, codes).where(~F.col("all_five"))
    main = F.array(*[F.lit(b) for b in S.MAIN_BUCKETS])
    missing = F.filter(main, lambda b: ~F.array_contains(F.col("buckets"), b))
    return cov.select("pitcher", "game_pk", "game_date", missing.alias("missing"))


def leadoff_second_pa_cases(pitches: DataFrame, codes: DataFrame) -> DataFrame:
    """Every Leadoff_2nd_PA detail row (all pitchers) with the inning it fell in."""
    d = detail_projection(pitches, codes, pa_cols=("inning",))
    return d.where(F.col("bucket") == S.LEADOFF_2ND_PA).select(
        "pitcher", "game_pk", "game_date", "at_bat_number", "inning", "pitch_name"
    )


def fresh_first_pitch_rate(pitches: DataFrame, roster: DataFrame) -> DataFrame:
    """Per rostered pitcher: PAs, PAs with a labelled first pitch, those at 0-0, and the rate."""
    label = label_column(pitches)
    pa = plate_appearances(scoped_pitches(pitches, roster), label)
    per_pa = pa.groupBy(*S.PA_KEY).agg(
        F.max(F.col("first").isNotNull()).alias("labelled"), F.max("fresh").alias("fresh")
    )
    out = per_pa.groupBy("pitcher").agg(
        F.count(F.lit(1)).alias("pas"),
        F.sum(F.col("labelled").cast("long")).alias("labelled_pas"),
        F.sum(F.col("fresh").cast("long")).alias("fresh_pas"),
    )
    rate = F.when(F.col("labelled_pas") > 0, F.col("fresh_pas") / F.col("labelled_pas"))
    return out.select("pitcher", "pas", "labelled_pas", "fresh_pas", rate.alias("rate"))


# -- labels and dictionary ---------------------------------------------------------

def unlabelled_pitch_audit(pitches: DataFrame) -> DataFrame:
    """Per pitcher and season: rows, and rows lacking a usable label by kind of gap."""
    cleaned = clean_label("pitch_name")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return pitches.groupBy("pitcher", F.year("game_date").cast("int").alias("season")).agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("pitch_name").isNull()).alias("null_name"),
        n(F.col("pitch_name").isNotNull() & cleaned.isNull()).alias("blank_name"),
        n(F.col("pitch_type").isNull()).alias("null_code"),
        n(cleaned.isNull() & F.col("pitch_type").isNull()).alias("unresolved"),
    )


def _code_name_counts(pitches: DataFrame) -> DataFrame:
    return (
        pitches.select("pitch_type", clean_label("pitch_name").alias("cleaned"))
        .where(F.col("cleaned").isNotNull())
        .groupBy("pitch_type", "cleaned").agg(F.count(F.lit(1)).alias("rows"))
    )


def pitch_name_catalog(pitches: DataFrame, codes: DataFrame) -> DataFrame:
    """Every (code, cleaned name) pair in the feed against the dictionary."""
    named = with_code_names(_code_name_counts(pitches), codes)
    differs = F.coalesce(F.col("dictionary_name") != F.col("cleaned"), F.lit(False))
    return named.select("pitch_type", "cleaned", "rows", "dictionary_name", differs.alias("differs"))


def dictionary_gaps(pitches: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes the feed uses that the dictionary lacks, with their rows and cleaned names."""
    per_code = (
        pitches.where(F.col("pitch_type").isNotNull())
        .groupBy("pitch_type", clean_label("pitch_name").alias("cleaned"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = broadcast_if_small(codes.select(F.col("code").alias("pitch_type")))
    gaps = per_code.join(known, "pitch_type", "left_anti")
    return gaps.groupBy("pitch_type").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.array_sort(F.collect_set("cleaned")).alias("names"),
    )


# -- earlier outputs ---------------------------------------------------------------

def orphan_outputs(archive: DataFrame, roster: DataFrame) -> DataFrame:
    """Archived output names with no exactly equal roster name."""
    per_name = archive.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("game_date").alias("last_game_date"),
        F.max("written_at").alias("written_at"),
    )
    return per_name.join(broadcast_if_small(roster.select("name")), "name", "left_anti")


@F.pandas_udf(T.StringType())
def spelling_key(names: pd.Series) -> pd.Series:
    """NFKD-decompose, drop combining marks, lower-case, keep only a-z."""
    def one(s: str) -> str:
        d = unicodedata.normalize("NFKD", s)
        base = "".join(ch for ch in d if not unicodedata.combining(ch)).lower()
        return "".join(ch for ch in base if "a" <= ch <= "z")
    return names.map(lambda s: None if s is None else one(s))


def spelling_variants(archive: DataFrame, roster: DataFrame) -> DataFrame:
    """Output and roster names that differ only in dots, spaces, underscores, case or accents.

    Names are made distinct first, so the Python normaliser sees each name
    once however many rows carry it.
    """
    rostered = roster.select("name").distinct().withColumn("on_roster", F.lit(1))
    names = (
        archive.select("name").distinct().withColumn("on_roster", F.lit(0))
        .unionByName(rostered)
        .groupBy("name").agg(F.max("on_roster").alias("on_roster"))
        .withColumn("norm", spelling_key("name"))
    )
    groups = names.groupBy("norm").agg(
        F.array_sort(F.collect_list("name")).alias("names"),
        F.sum("on_roster").cast("long").alias("on_roster"),
    )
    return groups.where(F.size("names") >= 2).select("norm", "names", "on_roster")


def summary_replay(archive: DataFrame) -> DataFrame:
    """Each output name's summary rebuilt from its archived detail rows."""
    out = counts_with_pct(archive, ["name", "bucket"], "pitch_name")
    return out.select("name", "bucket", "pitch_name", "count", "pct")


def summary_diff(pitches: DataFrame, roster: DataFrame, codes: DataFrame, archive: DataFrame) -> DataFrame:
    """Rows where a fresh run's summary differs from the archive's, for names on both sides."""
    new = first_pitch_summary(pitches, roster, codes).select(
        "name", "bucket", "pitch_name", F.col("count").alias("new_count"), F.col("pct").alias("new_pct"))
    old = summary_replay(archive).select(
        "name", "bucket", "pitch_name", F.col("count").alias("old_count"), F.col("pct").alias("old_pct"))
    both = new.select("name").distinct().join(old.select("name").distinct(), "name")
    joined = new.join(old, ["name", "bucket", "pitch_name"], "full").join(both, "name", "left_semi")
    changed = ~F.col("new_count").eqNullSafe(F.col("old_count")) | ~F.col("new_pct").eqNullSafe(F.col("old_pct"))
    return joined.where(changed).select("name", "bucket", "pitch_name", "old_count", "new_count",
                                        "old_pct", "new_pct")


# -- deliveries ----------------------------------------------------------------------

def exact_duplicate_pitches(pitches: DataFrame) -> DataFrame:
    """Pitch rows delivered two or more times unchanged, with their number of copies.

    Rows are grouped by key, delivery time and a hash of every column, so
    rows that differ anywhere are never counted as copies.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in pitches.columns])
    keys = [*S.PITCH_KEY, "ingested_at"]
    return (
        pitches.groupBy(*keys, row_hash.alias("__row"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*keys, "copies")
    )


def conflicting_pitch_versions(pitches: DataFrame) -> DataFrame:
    """Pitch keys delivered with two or more delivery times, and whether the code changed."""
    versions = pitches.select(*S.PITCH_KEY, "ingested_at", "pitch_type").distinct()
    out = versions.groupBy(*S.PITCH_KEY).agg(
        F.countDistinct("ingested_at").alias("versions"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        F.array_sort(F.collect_set("pitch_type")).alias("pitch_types"),
        (F.size(F.collect_set("pitch_type")) + F.max(F.col("pitch_type").isNull().cast("int"))).alias("__kinds"),
    )
    return out.where(F.col("versions") >= 2).select(
        *S.PITCH_KEY, "versions", "first_ingested", "last_ingested", "pitch_types",
        (F.col("__kinds") > 1).alias("type_changed"),
    )


def late_arrivals(pitches: DataFrame, late_days: int = 2) -> DataFrame:
    """Per game date: rows, rows delivered `late_days` or more days after the game, and the worst lag."""
    lag = F.datediff(F.to_date("ingested_at"), F.col("game_date"))
    return pitches.groupBy("game_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(lag >= late_days, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def at_bat_gaps(pitches: DataFrame) -> DataFrame:
    """Games whose PA numbers skip values."""
    abs_ = pitches.select("game_pk", "at_bat_number").distinct()
    out = abs_.groupBy("game_pk").agg(
        F.min("at_bat_number").alias("first_ab"),
        F.max("at_bat_number").alias("last_ab"),
        F.count(F.lit(1)).alias("distinct_abs"),
    )
    missing = (F.col("last_ab") - F.col("first_ab") + 1 - F.col("distinct_abs")).cast("long")
    return out.withColumn("missing", missing).where(F.col("missing") > 0)


def pitch_number_gaps(pitches: DataFrame) -> DataFrame:
    """PAs whose distinct pitch numbers are not exactly 1..max."""
    nums = pitches.select(*S.PITCH_KEY).distinct()
    out = nums.groupBy(*S.PA_KEY).agg(
        F.min("pitch_number").alias("min_pitch"),
        F.max("pitch_number").alias("max_pitch"),
        F.count(F.lit(1)).alias("distinct_pitches"),
    )
    ok = (F.col("min_pitch") == 1) & (F.col("distinct_pitches") == F.col("max_pitch"))
    return out.where(~ok)


# -- games and PAs ------------------------------------------------------------------

def shared_games(pitches: DataFrame, roster: DataFrame, codes: DataFrame) -> DataFrame:
    """Games where two or more rostered pitchers have detail rows."""
    d = first_pitch_detail(pitches, roster, codes).select("game_pk", "pitcher").distinct()
    out = d.groupBy("game_pk").agg(F.array_sort(F.collect_list("pitcher")).alias("pitchers"))
    return out.withColumn("n", F.size("pitchers").cast("long")).where(F.col("n") >= 2)


def multi_pitcher_half_innings(pitches: DataFrame) -> DataFrame:
    """Half-innings with more than one pitcher, pitchers in order of their first PA (ties by id)."""
    firsts = pitches.groupBy("game_pk", "inning", "inning_topbot", "pitcher").agg(
        F.min("at_bat_number").alias("first_ab")
    )
    out = firsts.groupBy("game_pk", "inning", "inning_topbot").agg(
        F.array_sort(F.collect_list(F.struct("first_ab", "pitcher"))).alias("__order")
    )
    return out.select(
        "game_pk", "inning", "inning_topbot",
        F.transform("__order", lambda x: x["pitcher"]).alias("pitchers"),
        F.size("__order").cast("long").alias("n"),
    ).where(F.col("n") >= 2)


def pa_pitch_sequences(pitches: DataFrame, codes: DataFrame) -> DataFrame:
    """Every PA's pitches in order as resolved names, with the position of the first labelled one."""
    newest = F.col("ingested_at") if "ingested_at" in pitches.columns else F.lit(None).cast("timestamp_ntz")
    per_pitch = pitches.groupBy(*S.PITCH_KEY).agg(
        F.max(F.struct(newest.alias("t"), F.col("pitch_type"), F.col("pitch_name"))).alias("pick"),
        F.max(F.col("pitch_name").isNotNull()).alias("labelled"),
    )
    named = with_code_names(per_pitch.withColumn("__code", F.col("pick.pitch_type")), codes, code_col="__code")
    element = F.struct(
        F.col("pitch_number"),
        resolve_name(F.col("pick.pitch_name"), F.col("pick.pitch_type"), F.col("dictionary_name")).alias("name"),
        F.col("labelled"),
    )
    seqs = named.groupBy(*S.PA_KEY).agg(F.array_sort(F.collect_list(element)).alias("__seq"))
    pos = F.array_position(F.transform("__seq", lambda x: x["labelled"]), True).cast("int")
    return seqs.select(
        *S.PA_KEY,
        F.transform("__seq", lambda x: x["name"]).alias("sequence"),
        F.size("__seq").cast("int").alias("n_pitches"),
        F.when(pos > 0, pos).alias("first_labelled"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_SQL_ROSTERED_GAMES = f"""
WITH {sql_scope()},
games AS (
  SELECT pitcher, game_pk, max(game_date) AS game_date, bool_or(inning = 1) AS started
  FROM scope GROUP BY pitcher, game_pk
),
detail AS ({FIRST_PITCH_DETAIL_SQL}),
covered AS (
  SELECT pitcher, game_pk, list_sort(list(DISTINCT bucket)) AS buckets FROM detail GROUP BY pitcher, game_pk
)"""

START_COUNTS_SQL = f"""
{_SQL_ROSTERED_GAMES}
SELECT r.name, r.pitcher,
       count(g.game_pk) AS games,
       coalesce(sum(CASE WHEN g.started THEN 1 ELSE 0 END), 0) AS starts,
       count(c.game_pk) AS bucketed_starts
FROM roster r
LEFT JOIN games g ON g.pitcher = r.pitcher
LEFT JOIN covered c ON c.pitcher = g.pitcher AND c.game_pk = g.game_pk
GROUP BY r.name, r.pitcher
"""

BUCKET_COVERAGE_SQL = f"""
{_SQL_ROSTERED_GAMES}
SELECT g.pitcher, g.game_pk, g.game_date, coalesce(c.buckets, []::VARCHAR[]) AS buckets,
       coalesce(list_has_all(c.buckets,
         ['Batter_1', 'Batter_2', 'Batter_3', 'Inning_2_leadoff', 'Inning_3_leadoff']), false) AS all_five
FROM games g LEFT JOIN covered c ON c.pitcher = g.pitcher AND c.game_pk = g.game_pk
WHERE g.started
"""

INCOMPLETE_STARTS_SQL = f"""
SELECT pitcher, game_pk, game_date,
       list_filter(['Batter_1', 'Batter_2', 'Batter_3', 'Inning_2_leadoff', 'Inning_3_leadoff'],
                   lambda b: NOT list_contains(buckets, b)) AS missing
FROM ({BUCKET_COVERAGE_SQL}) WHERE NOT all_five
"""

LEADOFF_SECOND_PA_CASES_SQL = f"""
WITH {sql_scope(rostered=False)},
{sql_first_pitches('scope')}
SELECT b.pitcher, b.game_pk, b.game_date, b.at_bat_number, b.inning,
       coalesce({sql_clean('b.pitch_name')}, c.name, b.pitch_type) AS pitch_name
FROM bucketed b
JOIN starts st ON st.pitcher = b.pitcher AND st.game_pk = b.game_pk
LEFT JOIN pitch_codes c ON c.code = b.pitch_type
WHERE b.bucket = 'Leadoff_2nd_PA'
"""

FRESH_FIRST_PITCH_RATE_SQL = f"""
WITH {sql_scope()},
{sql_first_pitches('scope')},
pas AS (SELECT DISTINCT pitcher, game_pk, at_bat_number FROM scope)
SELECT p.pitcher, count(*) AS pas, count(f.at_bat_number) AS labelled_pas,
       count(*) FILTER (WHERE f.fresh) AS fresh_pas,
       CASE WHEN count(f.at_bat_number) > 0
            THEN count(*) FILTER (WHERE f.fresh) / count(f.at_bat_number) END AS rate
FROM pas p LEFT JOIN firsts f
  ON f.pitcher = p.pitcher AND f.game_pk = p.game_pk AND f.at_bat_number = p.at_bat_number
GROUP BY p.pitcher
"""

UNLABELLED_PITCH_AUDIT_SQL = f"""
SELECT pitcher, CAST(year(game_date) AS INTEGER) AS season, count(*) AS rows,
       count(*) FILTER (WHERE pitch_name IS NULL) AS null_name,
       count(*) FILTER (WHERE pitch_name IS NOT NULL AND {sql_clean('pitch_name')} IS NULL) AS blank_name,
       count(*) FILTER (WHERE pitch_type IS NULL) AS null_code,
       count(*) FILTER (WHERE {sql_clean('pitch_name')} IS NULL AND pitch_type IS NULL) AS unresolved
FROM pitches GROUP BY pitcher, season
"""

PITCH_NAME_CATALOG_SQL = f"""
SELECT p.pitch_type, p.cleaned, count(*) AS rows, c.name AS dictionary_name,
       coalesce(c.name <> p.cleaned, false) AS differs
FROM (SELECT pitch_type, {sql_clean('pitch_name')} AS cleaned FROM pitches) p
LEFT JOIN pitch_codes c ON c.code = p.pitch_type
WHERE p.cleaned IS NOT NULL
GROUP BY p.pitch_type, p.cleaned, c.name
"""

DICTIONARY_GAPS_SQL = f"""
SELECT pitch_type, count(*) AS rows,
       coalesce(list_sort(list(DISTINCT {sql_clean('pitch_name')})
                FILTER (WHERE {sql_clean('pitch_name')} IS NOT NULL)), []::VARCHAR[]) AS names
FROM pitches
WHERE pitch_type IS NOT NULL AND pitch_type NOT IN (SELECT code FROM pitch_codes)
GROUP BY pitch_type
"""

ORPHAN_OUTPUTS_SQL = """
SELECT name, count(*) AS rows, max(game_date) AS last_game_date, max(written_at) AS written_at
FROM detail_archive WHERE name NOT IN (SELECT name FROM roster)
GROUP BY name
"""

SUMMARY_REPLAY_SQL = sql_mix("SELECT * FROM detail_archive", "name, bucket", "pitch_name")

SUMMARY_DIFF_SQL = f"""
WITH new AS (SELECT name, bucket, pitch_name, count, pct FROM ({FIRST_PITCH_SUMMARY_SQL})),
old AS ({SUMMARY_REPLAY_SQL}),
both_names AS (SELECT DISTINCT name FROM new INTERSECT SELECT DISTINCT name FROM old)
SELECT coalesce(n.name, o.name) AS name, coalesce(n.bucket, o.bucket) AS bucket,
       coalesce(n.pitch_name, o.pitch_name) AS pitch_name,
       o.count AS old_count, n.count AS new_count, o.pct AS old_pct, n.pct AS new_pct
FROM new n FULL JOIN old o ON o.name = n.name AND o.bucket = n.bucket AND o.pitch_name = n.pitch_name
WHERE coalesce(n.name, o.name) IN (SELECT name FROM both_names)
  AND (n.count IS DISTINCT FROM o.count OR n.pct IS DISTINCT FROM o.pct)
"""

EXACT_DUPLICATE_PITCHES_SQL = """
SELECT pitcher, game_pk, at_bat_number, pitch_number, ingested_at, count(*) AS copies
FROM pitches GROUP BY ALL HAVING count(*) >= 2
"""

CONFLICTING_PITCH_VERSIONS_SQL = """
SELECT pitcher, game_pk, at_bat_number, pitch_number,
       count(DISTINCT ingested_at) AS versions, min(ingested_at) AS first_ingested,
       max(ingested_at) AS last_ingested,
       coalesce(list_sort(list(DISTINCT pitch_type) FILTER (WHERE pitch_type IS NOT NULL)),
                []::VARCHAR[]) AS pitch_types,
       count(DISTINCT coalesce(pitch_type, chr(0) || 'null')) > 1 AS type_changed
FROM pitches GROUP BY pitcher, game_pk, at_bat_number, pitch_number
HAVING count(DISTINCT ingested_at) >= 2
"""

LATE_ARRIVALS_SQL = """
SELECT game_date, count(*) AS rows,
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) - game_date >= 2) AS late_rows,
       CAST(max(CAST(ingested_at AS DATE) - game_date) AS INTEGER) AS max_lag_days
FROM pitches GROUP BY game_date
"""

AT_BAT_GAPS_SQL = """
SELECT * FROM (
  SELECT game_pk, min(at_bat_number) AS first_ab, max(at_bat_number) AS last_ab,
         count(DISTINCT at_bat_number) AS distinct_abs,
         max(at_bat_number) - min(at_bat_number) + 1 - count(DISTINCT at_bat_number) AS missing
  FROM pitches GROUP BY game_pk
) WHERE missing > 0
"""

PITCH_NUMBER_GAPS_SQL = """
SELECT * FROM (
  SELECT pitcher, game_pk, at_bat_number, min(pitch_number) AS min_pitch, max(pitch_number) AS max_pitch,
         count(DISTINCT pitch_number) AS distinct_pitches
  FROM pitches GROUP BY pitcher, game_pk, at_bat_number
) WHERE NOT (min_pitch = 1 AND distinct_pitches = max_pitch)
"""

SHARED_GAMES_SQL = f"""
SELECT game_pk, list_sort(list(DISTINCT pitcher)) AS pitchers, count(DISTINCT pitcher) AS n
FROM ({FIRST_PITCH_DETAIL_SQL}) GROUP BY game_pk HAVING count(DISTINCT pitcher) >= 2
"""

MULTI_PITCHER_HALF_INNINGS_SQL = """
SELECT game_pk, inning, inning_topbot, list(pitcher ORDER BY first_ab, pitcher) AS pitchers, count(*) AS n
FROM (SELECT game_pk, inning, inning_topbot, pitcher, min(at_bat_number) AS first_ab
      FROM pitches GROUP BY ALL)
GROUP BY game_pk, inning, inning_topbot HAVING count(*) >= 2
"""

PA_PITCH_SEQUENCES_SQL = f"""
WITH picked AS (
  SELECT *, row_number() OVER (PARTITION BY pitcher, game_pk, at_bat_number, pitch_number
                               ORDER BY ingested_at DESC NULLS LAST, pitch_type DESC NULLS LAST,
                                        pitch_name DESC NULLS LAST) AS k,
         bool_or(pitch_name IS NOT NULL) OVER (PARTITION BY pitcher, game_pk, at_bat_number, pitch_number)
           AS labelled
  FROM pitches
),
named AS (
  SELECT b.pitcher, b.game_pk, b.at_bat_number, b.pitch_number, b.labelled,
         coalesce({sql_clean('b.pitch_name')}, c.name, b.pitch_type) AS name
  FROM picked b LEFT JOIN pitch_codes c ON c.code = b.pitch_type WHERE b.k = 1
)
SELECT pitcher, game_pk, at_bat_number,
       list(name ORDER BY pitch_number) AS sequence,
       CAST(count(*) AS INTEGER) AS n_pitches,
       CAST(min(CASE WHEN labelled THEN pos END) AS INTEGER) AS first_labelled
FROM (SELECT *, row_number() OVER (PARTITION BY pitcher, game_pk, at_bat_number ORDER BY pitch_number) AS pos
      FROM named)
GROUP BY pitcher, game_pk, at_bat_number
"""


ship_by_value(__name__)
