"""The first-pitch report: per-start detail and per-pitcher pitch-mix summary.

For each pitcher, the report finds the games they started (any appearance
in inning 1), the first labelled pitch of each plate appearance, and sorts
the 0-0 first pitches to the first three batters of the game and to the
leadoff batters of innings 2 and 3 into situation buckets. The detail has
one row per bucketed pitch; the summary counts pitch names per bucket with
their rounded share.

Plan shape: scan (filters pushed) -> broadcast roster semi-join -> partial
PA aggregate -> shuffle of PA rows -> final PA aggregate -> one shuffle of
PA rows by (pitcher, game_pk) for all windows -> bucketed rows -> broadcast
code and roster lookups. The summary adds two small shuffles of counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens import schema as S
from pitchlens.functions.labels import WHITESPACE, clean_label, lookup_name, with_code_names
from pitchlens.functions.shares import counts_with_pct
from pitchlens.operators.joins import attach_roster_names, restrict_to_roster, validated_roster
from pitchlens.operators.sequence import label_column, plate_appearances, require_keys
from pitchlens.sources.tables import in_date_range, regular_season


def scoped_pitches(pitches: DataFrame, roster: DataFrame | None = None,
                   start: dt.date | None = S.DEFAULT_START, end: dt.date | None = S.DEFAULT_END,
                   game_type: str | None = S.REGULAR_SEASON) -> DataFrame:
    """Pitches in the report's scope.

    Game type and date range are plain filters pushed into the scan; the
    roster (if given) is a semi-join. Null sequence keys fail the job with
    a message.
    """
    p = pitches
    if game_type is not None:
        p = regular_season(p, game_type)
    p = p.where(in_date_range(start, end))
    if roster is not None:
        # Checked here, because the join would drop rows without a pitcher.
        known = F.coalesce("pitcher", F.raise_error(F.lit("pitches has a null pitcher")).cast("long"))
        p = restrict_to_roster(p.withColumn("pitcher", known), roster)
    return require_keys(p)


def resolved_first_name(label: str) -> F.Column:
    """Display name of a PA's first pitch (columns of its `first` struct).

    With a pitch_name feed: the cleaned name, else the dictionary name of
    the code. With a code-only feed: the dictionary name of the code, the
    code itself when unknown.
    """
    by_code = lookup_name(F.col("first.pitch_type"), F.col("dictionary_name"))
    if label == "pitch_name":
        return F.coalesce(clean_label(F.col("first.pitch_name")), by_code)
    return by_code


def with_first_name(pa: DataFrame, codes: DataFrame, label: str, out: str = "pitch_name") -> DataFrame:
    """Add the resolved display name of each PA's first pitch as `out`."""
    named = with_code_names(pa.withColumn("__code", F.col("first.pitch_type")), codes, code_col="__code")
    return named.withColumn(out, resolved_first_name(label)).drop("__code", "dictionary_name")


def detail_rows(pa: DataFrame, codes: DataFrame, label: str, carry: tuple[str, ...] = (),
                pa_cols: tuple[str, ...] = ()) -> DataFrame:
    """Bucketed first pitches of started games with resolved names.

    `carry` columns come from the first pitch's row, `pa_cols` from the PA.
    """
    bucketed = pa.where(F.col("started") & F.col("bucket").isNotNull())
    named = with_code_names(
        bucketed.withColumn("__code", F.col("first.pitch_type")), codes, code_col="__code"
    )
    return named.select(
        "pitcher", "game_pk", F.col("first.game_date").alias("game_date"), "at_bat_number", "bucket",
        resolved_first_name(label).alias("pitch_name"),
        *[F.col(f"first.{c}").alias(c) for c in carry],
        *[F.col(c) for c in pa_cols],
    )


def detail_projection(pitches: DataFrame, codes: DataFrame, start: dt.date | None = S.DEFAULT_START,
                      end: dt.date | None = S.DEFAULT_END, game_type: str | None = S.REGULAR_SEASON,
                      carry: tuple[str, ...] = (), pa_cols: tuple[str, ...] = ()) -> DataFrame:
    """League-wide detail: the report's rules for every pitcher in the feed, rostered or not."""
    label = label_column(pitches)
    pa = plate_appearances(scoped_pitches(pitches, None, start, end, game_type), label, carry,
                           _per_pa(pa_cols))
    return detail_rows(pa, codes, label, carry, pa_cols)


def _per_pa(pa_cols: tuple[str, ...]) -> tuple[str, ...]:
    derived = {"inning", "inning_topbot", "pa_order", "slot_seq", "fresh", "fresh_leadoff", "started"}
    return tuple(c for c in pa_cols if c not in derived)


def first_pitch_detail(pitches: DataFrame, roster: DataFrame, codes: DataFrame,
                       start: dt.date | None = S.DEFAULT_START, end: dt.date | None = S.DEFAULT_END,
                       game_type: str | None = S.REGULAR_SEASON, carry: tuple[str, ...] = (),
                       pa_cols: tuple[str, ...] = ()) -> DataFrame:
    """Per rostered pitcher, each start's bucketed first pitches.

    Columns: pitcher, name, game_pk, game_date, at_bat_number, bucket,
    pitch_name (+ `carry` from the first pitch's row, + `pa_cols` of the
    PA). The roster must list each name and each id once; the job fails
    with a message otherwise.
    """
    roster = validated_roster(roster)
    label = label_column(pitches)
    pa = plate_appearances(scoped_pitches(pitches, roster, start, end, game_type), label, carry,
                           _per_pa(pa_cols))
    return attach_roster_names(detail_rows(pa, codes, label, carry, pa_cols), roster)


def summary_from_detail(detail: DataFrame, keys: tuple[str, ...] = ("pitcher", "name")) -> DataFrame:
    """Count and half-even share of each pitch name per pitcher and bucket.

    Rows with a null name are left out of counts and totals.
    """
    out = counts_with_pct(detail, [*keys, "bucket"], "pitch_name")
    return out.select(*keys, "bucket", "pitch_name", "count", "pct")


def first_pitch_summary(pitches: DataFrame, roster: DataFrame, codes: DataFrame,
                        start: dt.date | None = S.DEFAULT_START, end: dt.date | None = S.DEFAULT_END,
                        game_type: str | None = S.REGULAR_SEASON) -> DataFrame:
    """Per rostered pitcher and bucket: count and rounded percentage of each first-pitch name."""
    return summary_from_detail(first_pitch_detail(pitches, roster, codes, start, end, game_type))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the queries above return, written in
# the plain form: per-row windows, a join back to the first pitch, and
# explicit starts. Views: pitches, roster, pitch_codes.

SQL_WHITESPACE = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)


def sql_clean(expr: str) -> str:
    """DuckDB twin of `clean_label`."""
    return f"nullif(trim({expr}, {SQL_WHITESPACE}), '')"


def sql_first_pitches(scope: str, label: str = "pitch_name") -> str:
    """Per PA of `scope` rows: its first labelled pitch row, pa_order and fresh flag."""
    return f"""
    ranked AS (
      SELECT *,
             dense_rank() OVER (PARTITION BY pitcher, game_pk, inning, inning_topbot
                                ORDER BY at_bat_number) AS pa_order
      FROM {scope}
    ),
    first_numbers AS (
      SELECT pitcher, game_pk, at_bat_number, min(pitch_number) AS first_number
      FROM {scope} WHERE {label} IS NOT NULL
      GROUP BY pitcher, game_pk, at_bat_number
    ),
    first_candidates AS (
      SELECT r.*, coalesce(r.balls = 0 AND r.strikes = 0, false) AS zero_zero,
             row_number() OVER (
               PARTITION BY r.pitcher, r.game_pk, r.at_bat_number
               ORDER BY coalesce(r.balls = 0 AND r.strikes = 0, false) DESC,
                        r.ingested_at DESC NULLS LAST, r.balls DESC NULLS LAST,
                        r.strikes DESC NULLS LAST, r.pitch_type DESC NULLS LAST,
                        r.pitch_name DESC NULLS LAST) AS pick
      FROM ranked r
      JOIN first_numbers f
        ON r.pitcher = f.pitcher AND r.game_pk = f.game_pk
       AND r.at_bat_number = f.at_bat_number AND r.pitch_number = f.first_number
      WHERE r.{label} IS NOT NULL
    ),
    firsts AS (
      SELECT *, zero_zero AS fresh, zero_zero AND pa_order = 1 AS fresh_leadoff
      FROM first_candidates WHERE pick = 1
    ),
    slots AS (
      SELECT pitcher, game_pk, at_bat_number,
             row_number() OVER (PARTITION BY pitcher, game_pk ORDER BY at_bat_number) - 1 AS slot_seq
      FROM firsts WHERE fresh_leadoff
    ),
    bucketed AS (
      SELECT f.*, coalesce(s.slot_seq, -1) AS slot_seq,
             CASE
               WHEN f.fresh AND f.inning = 1 AND f.pa_order = 1 THEN 'Batter_1'
               WHEN f.fresh AND f.inning = 1 AND f.pa_order = 2 THEN 'Batter_2'
               WHEN f.fresh AND f.inning = 1 AND f.pa_order = 3 THEN 'Batter_3'
               WHEN f.fresh AND f.inning = 2 AND f.pa_order = 1 THEN 'Inning_2_leadoff'
               WHEN f.fresh AND f.inning = 3 AND f.pa_order = 1 THEN 'Inning_3_leadoff'
               WHEN s.slot_seq = 1 THEN 'Leadoff_2nd_PA'
             END AS bucket
      FROM firsts f
      LEFT JOIN slots s
        ON f.pitcher = s.pitcher AND f.game_pk = s.game_pk AND f.at_bat_number = s.at_bat_number
    ),
    starts AS (SELECT DISTINCT pitcher, game_pk FROM {scope} WHERE inning = 1)"""


def sql_scope(rostered: bool = True, dated: bool = True) -> str:
    """CTE `scope`: regular-season pitches, optionally in the default range and rostered."""
    conds = ["game_type = 'R'"]
    if dated:
        conds.append("game_date BETWEEN DATE '2026-03-01' AND DATE '2026-12-31'")
    if rostered:
        conds.append("pitcher IN (SELECT pitcher FROM roster)")
    return f"""
    scope AS (SELECT * FROM pitches WHERE {' AND '.join(conds)})"""


SQL_RESOLVED_NAME = (
    f"coalesce({sql_clean('b.pitch_name')}, c.name, b.pitch_type)"
)


def sql_detail(rostered: bool = True, dated: bool = True, extra: str = "") -> str:
    """The detail rows: bucketed first pitches of starts, names resolved."""
    name_col = "r.name, " if rostered else ""
    roster_join = "JOIN roster r ON r.pitcher = b.pitcher" if rostered else ""
    return f"""
WITH {sql_scope(rostered, dated)},
{sql_first_pitches('scope')}
SELECT b.pitcher, {name_col}b.game_pk, b.game_date, b.at_bat_number, b.bucket,
       {SQL_RESOLVED_NAME} AS pitch_name{extra}
FROM bucketed b
JOIN starts st ON st.pitcher = b.pitcher AND st.game_pk = b.game_pk
{roster_join}
LEFT JOIN pitch_codes c ON c.code = b.pitch_type
WHERE b.bucket IS NOT NULL
"""


DETAIL_PROJECTION_SQL = sql_detail(rostered=False)

FIRST_PITCH_DETAIL_SQL = sql_detail()


def sql_mix(source: str, group: str, value: str, out_value: str | None = None) -> str:
    """Count and half-even pct of `value` per `group` over the rows of `source`."""
    out_value = out_value or value
    return f"""
SELECT {group}, {value} AS {out_value}, count(*) AS count,
       round_even(count(*) / sum(count(*)) OVER (PARTITION BY {group}) * 100 * 10, 0) / 10 AS pct
FROM ({source}) src
WHERE {value} IS NOT NULL
GROUP BY {group}, {value}
"""


FIRST_PITCH_SUMMARY_SQL = f"""
SELECT pitcher, name, bucket, pitch_name, count, pct FROM (
{sql_mix(FIRST_PITCH_DETAIL_SQL, 'pitcher, name, bucket', 'pitch_name')}
)
"""
