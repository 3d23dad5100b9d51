"""Longer views of a pitcher's habits: phases of steady mix, pooled shares and recurring orders of pitches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens import schema as S
from pitchlens.functions.labels import resolve_name, with_code_names
from pitchlens.functions.shares import counts_with_pct
from pitchlens.functions.shipping import ship_by_value
from pitchlens.operators.joins import attach_roster_names, restrict_to_roster, validated_roster
from pitchlens.operators.sequence import label_column, plate_appearances
from pitchlens.plans.first_pitch import scoped_pitches, with_first_name
from pitchlens.session import materialised
from pitchlens.sources.tables import in_date_range, regular_season
from pitchlens.streaming.upsert import newest_per_key


def named_pitches(pitches: DataFrame, roster: DataFrame, codes: DataFrame,
                  start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Current regular-season pitches of rostered pitchers whose name resolves, with it as `pitch_name`."""
    own = regular_season(newest_per_key(restrict_to_roster(pitches, roster))).where(in_date_range(start, end))
    named = with_code_names(own.select(*S.PITCH_KEY, "game_date", "pitch_type", "pitch_name"), codes)
    return named.withColumn("pitch_name", resolve_name("pitch_name", "pitch_type", "dictionary_name")).where(
        F.col("pitch_name").isNotNull()).drop("pitch_type", "dictionary_name")


# -- phases --------------------------------------------------------------------

def phase_starts(counts: np.ndarray, penalty: float) -> list[int]:
    """Where phases begin in a sequence of games (rows) with counts of each pitch name (columns).

    The division costs least: each phase costs `penalty` and -2 times the log
    likelihood of its pitches under its own shares. A beginning that is worse
    than a later one by more than the penalty can never be the best again, so
    few are compared for each game.
    """
    sums = np.concatenate([np.zeros((1, counts.shape[1])), np.cumsum(counts, axis=0)])
    best, previous, open_starts = np.zeros(len(sums)), np.zeros(len(sums), int), np.array([0])
    for end in range(1, len(sums)):
        own = sums[end] - sums[open_starts]
        size = own.sum(axis=1, keepdims=True)
        cost = best[open_starts] - 2 * (own * np.log(np.where(own > 0, own / size, 1))).sum(axis=1)
        pick = int(np.argmin(cost))
        best[end], previous[end] = cost[pick] + penalty, open_starts[pick]
        open_starts = np.append(open_starts[cost <= best[end] + 1e-6], end)
    starts, at = [], len(sums) - 1
    while at:
        at = int(previous[at])
        starts.append(at)
    return starts[::-1]


def _phases(games: pa.Table) -> pa.Table:
    """The phase of each of a pitcher's games."""
    frame = games.to_pandas()
    table = frame.pivot_table(index=["first_date", "game_pk"], columns="pitch_name", values="count", fill_value=0).sort_index()
    starts = phase_starts(table.to_numpy(float), 10 * np.log(frame["count"].sum()))
    phase = np.searchsorted(starts, np.arange(len(table)), side="right")
    return pa.table({"pitcher": pa.array([int(frame["pitcher"][0])] * len(table), pa.int64()),
                     "game_pk": pa.array(table.index.get_level_values("game_pk"), pa.int64()), "phase": pa.array(phase, pa.int32())})


def pitch_mix_phases(pitches: DataFrame, roster: DataFrame, codes: DataFrame) -> DataFrame:
    """Each rostered pitcher's phases of steady pitch mix, in time order, with the mix of each.

    A task holds one pitcher's career as a count for each game and name.
    """
    rows = named_pitches(pitches, validated_roster(roster), codes)
    games = rows.groupBy(*S.GAME_KEY, "pitch_name").agg(F.count("*").alias("count"), F.min("game_date").alias("first_date"))
    games = materialised(games.withColumn("first_date", F.min("first_date").over(Window.partitionBy(*S.GAME_KEY))), "game-mixes")
    phases = games.groupBy("pitcher").applyInArrow(_phases, "pitcher long, game_pk long, phase int")
    dated = games.join(phases, S.GAME_KEY).withColumn("start_date", F.min("first_date").over(Window.partitionBy("pitcher", "phase"))).withColumn(
        "end_date", F.max("first_date").over(Window.partitionBy("pitcher", "phase")))
    mix = counts_with_pct(dated, ["pitcher", "phase", "start_date", "end_date"], "pitch_name", weight="count")
    return attach_roster_names(mix, roster).select("pitcher", "name", "phase", "start_date", "end_date", "pitch_name", "count", "pct")


# -- pooled shares ---------------------------------------------------------------

LEAST_STRENGTH, MOST_STRENGTH = 1.0, 10_000.0


def _slopes(strengths: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Log likelihood of the counts and its slope for each strength, summed over a task's rows.

    A row with count c and prior share q adds the sum of log(s*q + i) for i < c.
    """

    def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(strengths)))
        for batch in batches:
            sign, q, c = (batch[name].to_numpy() for name in ("sign", "q", "count"))
            for n in range(int(c.max(initial=0))):
                more = c > n
                at = strengths[:, None] * q[more] + n
                total += (np.log(at) * sign[more]).sum(axis=1), (q[more] / at * sign[more]).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(strengths))), *map(pa.array, total)], names=["k", "likelihood", "slope"])

    return slopes


def pooling_strength(counts: DataFrame, points: int = 64, passes: int = 7) -> float:
    """The strength from 1 to 10,000 that makes all counts likeliest.

    `counts` has `count` and `q` of each name, with sign 1, and of each group's
    total, with q 1 and sign -1. The best of some strengths is found first, then the
    place beside it where the slope passes zero, ever more closely.
    """
    low, high = LEAST_STRENGTH, MOST_STRENGTH
    for n in range(passes):
        grid = np.geomspace(low, high, points)
        rows = counts.mapInArrow(_slopes(grid), "k long, likelihood double, slope double").groupBy("k").agg(
            F.sum("likelihood").alias("likelihood"), F.sum("slope").alias("slope")).orderBy("k").collect()
        likelihood, slope = (np.array([getattr(r, name) for r in rows]) for name in ("likelihood", "slope"))
        if n == 0:
            if not len(rows) or np.ptp(likelihood) < 1e-9:
                return MOST_STRENGTH
            best = int(np.argmax(likelihood))
            if best == 0 and slope[0] <= 0 or best == points - 1 and slope[-1] >= 0:
                return float(grid[best])
            low, high = grid[max(best - 1, 0)], grid[min(best + 1, points - 1)]
        else:
            falling = int(np.argmax(slope <= 0)) if (slope <= 0).any() else points - 1
            low, high = grid[max(falling - 1, 0)], grid[falling]
    return float((low * high) ** 0.5)


def pooled_first_pitch_shares(pitches: DataFrame, roster: DataFrame, codes: DataFrame,
                              start: dt.date = S.DEFAULT_START, end: dt.date = S.DEFAULT_END) -> DataFrame:
    """First-pitch shares per pitcher and bucket, drawn towards how the pitcher opens plate appearances at large.

    With few starts a bucket's own share says little. Each share is
    (count + s*q) / (n + s): q is the name's share among all 0-0 first pitches of
    the pitcher's starts, and s, one number for all, is learned from the counts.
    """
    roster = validated_roster(roster)
    current = newest_per_key(restrict_to_roster(pitches, roster))
    label = label_column(current)
    pas = with_first_name(plate_appearances(scoped_pitches(current, roster, start, end), label), codes, label)
    opened = pas.where(F.col("started") & F.col("pitch_name").isNotNull()).groupBy("pitcher", "bucket", "fresh", "pitch_name").count()
    opened = materialised(opened, "openings")
    every = opened.where("fresh").groupBy("pitcher", "pitch_name").agg(F.sum("count").alias("openings"))
    prior = every.withColumn("q", F.col("openings") / F.sum("openings").over(Window.partitionBy("pitcher")))
    own = opened.where("bucket is not null").groupBy("pitcher", "bucket", "pitch_name").agg(F.sum("count").alias("count"))
    totals = own.groupBy("pitcher", "bucket").agg(F.sum("count").alias("n"))
    rows = totals.join(prior, "pitcher").join(own, ["pitcher", "bucket", "pitch_name"], "left").select(
        "pitcher", "bucket", "pitch_name", F.coalesce("count", F.lit(0)).alias("count"), "n", "q")
    rows = materialised(rows, "bucket-openings")
    terms = rows.select("count", "q", F.lit(1.0).alias("sign")).unionByName(totals.select(F.col("n").alias("count"), F.lit(1.0).alias("q"), F.lit(-1.0).alias("sign")))
    s = pooling_strength(materialised(terms, "pooling-terms"))
    share = (F.col("count") + s * F.col("q")) / (F.col("n") + s)
    return attach_roster_names(rows.withColumn("share", share), roster).select("pitcher", "name", "bucket", "pitch_name", "count", "share")


# -- recurring orders --------------------------------------------------------------

def frequent_pitch_patterns(pitches: DataFrame, roster: DataFrame, codes: DataFrame, least_count: int = 10, least_share: float = 0.05,
                            start: dt.date = S.DEFAULT_START, end: dt.date = S.DEFAULT_END) -> DataFrame:
    """Orders of two or more pitch names that recur in a pitcher's plate appearances, other pitches between them or not.

    Patterns grow by one name at a time. Each plate appearance remembers where
    a pattern first ends in it, so that the next name is sought from there, and
    only patterns that recur often enough are grown further.
    """
    roster = validated_roster(roster)
    rows = named_pitches(pitches, roster, codes, start, end)
    # A plate appearance has few pitches.
    pas = rows.groupBy(*S.PA_KEY).agg(F.transform(F.array_sort(F.collect_list(F.struct("pitch_number", "pitch_name"))), lambda p: p["pitch_name"]).alias("left"))
    pas = materialised(pas.select("pitcher", "left"), "pitch-orders")
    totals = pas.groupBy("pitcher").agg(F.count("*").alias("total"))
    grown, found = pas.withColumn("pattern", F.array().cast("array<string>")), None
    while True:
        longer = grown.withColumn("next", F.explode(F.array_distinct("left"))).select(
            "pitcher", F.concat("pattern", F.array("next")).alias("pattern"),
            F.slice("left", (F.array_position("left", F.col("next")) + 1).cast("int"), F.size("left")).alias("left"))
        longer = materialised(longer, "longer-patterns")
        often = longer.groupBy("pitcher", "pattern").agg(F.count("*").alias("count")).join(totals, "pitcher")
        often = materialised(often.where((F.col("count") >= least_count) & (F.col("count") >= least_share * F.col("total"))), "frequent-patterns")
        found = often if found is None else found.unionByName(often)
        if often.isEmpty():
            break
        grown = longer.where(F.size("left") > 0).join(often.select("pitcher", "pattern"), ["pitcher", "pattern"], "left_semi")
    listed = found.where(F.size("pattern") > 1).withColumn("share", F.col("count") / F.col("total"))
    return attach_roster_names(listed, roster).select("pitcher", "name", "pattern", "count", "share")


ship_by_value(__name__)
