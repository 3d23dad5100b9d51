"""Sequence-position operators over nested pitch logs.

The hierarchy is pitcher -> game -> half-inning -> plate appearance (PA) ->
pitch. Pitches are first reduced to one row per PA by a partial (map-side)
aggregate, which also collapses repeated deliveries before anything is
shuffled, so even a game delivered many times costs one row per PA per
task. The PA rows are then hash-partitioned once by (pitcher, game_pk), and
every window (PA order, first pitch, leadoff slots, starts) runs in that
partitioning. A (pitcher, game) group is one outing, so partitions stay
small and even when one pitcher throws a large share of all pitches.

The pitcher is part of every key: pitchers share games and half-innings,
and a PA's order means the n-th batter *this* pitcher faced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlens import schema as S


def label_column(df: DataFrame) -> str:
    """The column that labels a pitch: pitch_name when the feed has it, else pitch_type.

    Chosen from the schema when the plan is built.
    """
    return "pitch_name" if "pitch_name" in df.columns else "pitch_type"


def require_keys(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Fail with a clear message if a sequence key is null.

    The check is a projection in the plan: it runs inside the scan's stage and
    costs no extra pass. Apply it after the scope filters.
    """
    keys = [k for k in (keys or S.SEQUENCE_KEYS) if k in df.columns]
    out = []
    for c in df.columns:
        if c in keys:
            msg = F.lit(f"pitch feed has a null {c}; cannot order pitches without it")
            out.append(F.when(F.col(c).isNull(), F.raise_error(msg)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def with_keys(df: DataFrame) -> DataFrame:
    """Rows of a feed whose records may be cut short, with a value for each null sequence key.

    Rows without a pitcher or game belong to no outing and are left out. The
    others still show in which inning the pitcher appeared and whom they faced.
    Missing half-innings count as one of their own; rows without a plate
    appearance or pitch number come last and cannot be a first pitch.
    """
    label, last = label_column(df), F.lit(2**31 - 1)
    numbered = F.col("at_bat_number").isNotNull() & F.col("pitch_number").isNotNull()
    return df.where("pitcher IS NOT NULL AND game_pk IS NOT NULL").withColumns({
        label: F.when(numbered, F.col(label)),
        "inning": F.coalesce("inning", F.lit(0)),
        "inning_topbot": F.coalesce("inning_topbot", F.lit("")),
        "at_bat_number": F.coalesce("at_bat_number", last),
        "pitch_number": F.coalesce("pitch_number", last),
    })


def is_fresh_count(balls: Column | str = "balls", strikes: Column | str = "strikes") -> Column:
    """True at a 0-0 count; a null ball or strike count is not 0-0 (never null)."""
    b = F.col(balls) if isinstance(balls, str) else balls
    s = F.col(strikes) if isinstance(strikes, str) else strikes
    return F.coalesce((b == 0) & (s == 0), F.lit(False))


def by_game(df: DataFrame) -> DataFrame:
    """Hash-partition rows by (pitcher, game_pk), the key every later window shares."""
    return df.repartition(*S.GAME_KEY)


#: What identifies a plate appearance within its half-inning.
HALF_INNING_PA = ["pitcher", "game_pk", "inning", "inning_topbot", "at_bat_number"]


def first_labelled_pitch(columns: list[str], label: str, carry: tuple[str, ...] = ()) -> Column:
    """Aggregate over a PA's rows: its first labelled pitch as a struct, null if it has none.

    The greatest of several such structs is the first labelled pitch of all
    their rows, so partial results can be stored and merged with max().
    """
    newest = [F.col("ingested_at").alias("ingested_at")] if "ingested_at" in columns else []
    payload = [F.col(c) for c in ("balls", "strikes", "pitch_type", "pitch_name", "game_date") if c in columns]
    payload += [F.col(c) for c in carry if c not in ("balls", "strikes", "pitch_type", "pitch_name", "game_date")]
    # max() over a struct compares field by field: least pitch number
    # (negated), then a 0-0 copy, then the newest delivery, then values.
    ranked = F.struct(
        (-F.col("pitch_number")).alias("neg_pitch_number"),
        is_fresh_count().alias("fresh"),
        *newest,
        *payload,
    )
    return F.max(F.when(F.col(label).isNotNull(), ranked))


def plate_appearances(pitches: DataFrame, label: str | None = None, carry: tuple[str, ...] = (),
                      per_pa: tuple[str, ...] = ()) -> DataFrame:
    """Classify every plate appearance of every (pitcher, game).

    Returns one row per (pitcher, game_pk, inning, inning_topbot,
    at_bat_number) with:

    - ``first``: the PA's first labelled pitch as a struct (null if the PA
      has no labelled pitch). "Labelled" means the label column is not
      null; a blank name is a label. Repeated deliveries of that pitch
      count once: a 0-0 copy wins, then the newest delivery.
    - ``pa_order``: dense rank of the PA in the pitcher's half-inning.
    - ``fresh`` / ``fresh_leadoff``: first pitch at 0-0, and also PA 1.
    - ``slot_seq``: 0, 1, 2, ... over the pitcher's fresh leadoffs in the
      game by at_bat_number; -1 elsewhere.
    - ``started``: the pitcher has a row in inning 1 of this game.
    - ``bucket``: the situation label, or null.
    - ``game_date``: the game's date.

    `carry` names extra pitch columns copied from the first pitch's row;
    `per_pa` names columns constant over a PA (such as batter), kept as
    their greatest value over all of the PA's rows.
    """
    label = label or label_column(pitches)
    return classified(pitches.groupBy(*HALF_INNING_PA).agg(
        first_labelled_pitch(pitches.columns, label, carry).alias("first"), F.max("game_date").alias("game_date"),
        *[F.max(c).alias(c) for c in per_pa],
    ))


def classified(pa: DataFrame) -> DataFrame:
    """Adds what plate_appearances() says of each PA to rows of PAs with their first pitch."""
    pa = by_game(pa)
    half = Window.partitionBy("pitcher", "game_pk", "inning", "inning_topbot").orderBy("at_bat_number")
    same_pa = Window.partitionBy("pitcher", "game_pk", "at_bat_number")
    game = Window.partitionBy("pitcher", "game_pk")
    game_so_far = game.orderBy("at_bat_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    return (
        pa.withColumn("pa_order", F.dense_rank().over(half))
        # A PA whose rows straddle two half-innings keeps one first pitch.
        .withColumn("first", F.when(F.col("first") == F.max("first").over(same_pa), F.col("first")))
        .withColumn("fresh", F.coalesce(F.col("first.fresh"), F.lit(False)))
        .withColumn("fresh_leadoff", F.col("fresh") & (F.col("pa_order") == 1))
        .withColumn(
            "slot_seq",
            F.when(
                F.col("fresh_leadoff"),
                F.sum(F.col("fresh_leadoff").cast("int")).over(game_so_far) - 1,
            ).otherwise(F.lit(-1)),
        )
        .withColumn("started", F.max(F.col("inning") == 1).over(game))
        .withColumn("bucket", situation_bucket())
    )


def situation_bucket(fresh: str = "fresh", inning: str = "inning", pa_order: str = "pa_order",
                     slot_seq: str = "slot_seq") -> Column:
    """First matching situation rule, or null.

    Fresh first pitches: inning 1 PAs 1-3 are Batter_1..3; PA 1 of innings 2
    and 3 are the inning leadoffs. Otherwise slot 1 of the game's fresh
    leadoffs is Leadoff_2nd_PA, which can only happen in inning 4 or later
    because an earlier rule claims slot 1 in innings 2 and 3. This counts
    half-inning leadoffs, not the leadoff hitter's second PA.
    """
    f = F.col(fresh)
    i = F.col(inning)
    o = F.col(pa_order)
    return (
        F.when(f & (i == 1) & (o == 1), F.lit(S.BATTER_1))
        .when(f & (i == 1) & (o == 2), F.lit(S.BATTER_2))
        .when(f & (i == 1) & (o == 3), F.lit(S.BATTER_3))
        .when(f & (i == 2) & (o == 1), F.lit(S.INNING_2_LEADOFF))
        .when(f & (i == 3) & (o == 1), F.lit(S.INNING_3_LEADOFF))
        .when(F.col(slot_seq) == 1, F.lit(S.LEADOFF_2ND_PA))
    )


def started_games(pitches: DataFrame) -> DataFrame:
    """Every pitch of the (pitcher, game) pairs with an inning-1 row for that pitcher.

    A semi-join against the distinct starts (one pre-aggregated row per
    start) rather than a window over each game: adaptive execution can
    split a skewed game across tasks in a join, never in a window.
    """
    return pitches.join(distinct_starts(pitches).select(*S.GAME_KEY), S.GAME_KEY, "left_semi").select(*pitches.columns)


def distinct_starts(pitches: DataFrame) -> DataFrame:
    """One row per (pitcher, game_pk) with a row in inning 1, with the game's date."""
    return (
        pitches.where(F.col("inning") == 1)
        .groupBy(*S.GAME_KEY)
        .agg(F.max("game_date").alias("game_date"))
    )


def pa_orders(pitches: DataFrame) -> DataFrame:
    """pa_order for every distinct (pitcher, game_pk, inning, inning_topbot, at_bat_number)."""
    half = Window.partitionBy("pitcher", "game_pk", "inning", "inning_topbot").orderBy("at_bat_number")
    keys = ["pitcher", "game_pk", "inning", "inning_topbot", "at_bat_number"]
    return (
        pitches.select(*keys).distinct()
        .withColumn("pa_order", F.dense_rank().over(half))
    )


def first_pitch_flags(pitches: DataFrame, label: str | None = None) -> DataFrame:
    """For every distinct pitch key, whether it is its PA's first labelled pitch.

    The first labelled pitch has the least pitch_number among the PA's rows
    with a non-null label. The flag is never null.
    """
    label = label or label_column(pitches)
    per_key = pitches.groupBy(*S.PITCH_KEY).agg(
        F.max(F.col(label).isNotNull()).alias("labelled")
    )
    pa = Window.partitionBy(*S.PA_KEY)
    least = F.min(F.when(F.col("labelled"), F.col("pitch_number"))).over(pa)
    return per_key.select(
        *S.PITCH_KEY,
        F.coalesce(F.col("labelled") & (F.col("pitch_number") == least), F.lit(False)).alias("first_pitch"),
    )
