"""Learned models over the pitch feed.

- A first-pitch predictor: which pitch a rostered pitcher throws first in a
  situation, from what was thrown first in earlier games.
- A pitch-code imputer: fills codes for pitches delivered without one, from
  how hard each pitcher throws each code, how much it spins and how it moves.
- Pitcher clusters: k-means over each pitcher's first-pitch mix, iterated
  until the assignments stop changing.

The first two are fitted with plain aggregates, so they learn from every row
at any size, and a model is a small table that rows are joined with.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlens import schema as S
from pitchlens.operators.joins import broadcast_if_small
from pitchlens.plans.first_pitch import first_pitch_detail
from pitchlens.session import materialised


def commonest(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The most frequent value per group, the first by code point among equals, as column `usual`."""
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*keys).agg(F.min_by(value, F.struct(-F.col("n"), F.col(value))).alias("usual"))


def accuracy_against_usual(scored: DataFrame, learned: DataFrame, value: str, group: str) -> DataFrame:
    """Per group of scored rows, how often `predicted` is right and how often the pitcher's usual value is.

    Pitchers without learning rows count with the most frequent value of all.
    """
    overall = commonest(learned, [], value).first()["usual"]
    usual = F.coalesce("usual", F.lit(overall).cast("string"))
    rows = scored.join(commonest(learned, ["pitcher"], value), "pitcher", "left")
    return (
        rows.groupBy(group)
        .agg(F.count(F.lit(1)).alias("held_out"), F.count_if(F.col("predicted") == F.col(value)).alias("correct"),
             F.count_if(usual == F.col(value)).alias("usual_correct"))
        .select(group, "held_out", "correct", (F.col("correct") / F.col("held_out")).alias("accuracy"),
                (F.col("usual_correct") / F.col("held_out")).alias("baseline_accuracy"))
    )


# -- first-pitch predictor ----------------------------------------------------------

#: First day that is predicted; the model learns from the days before.
SPLIT_DATE = dt.date(2026, 8, 1)

#: How many first pitches a wider group's shares count for beside a narrower group's own.
BACKOFF = 5.0

#: Days after which a first pitch counts half. The one that did best just before the split date is used.
HALF_LIVES = [30, 120, 480]

#: How many days before the split date the half-lives are compared on.
TRIAL_DAYS = 60

SITUATION = ["pitcher", "bucket", "side"]


def predicted_names(learned: DataFrame, situations: DataFrame, day: dt.date, half_life: int) -> DataFrame:
    """The likeliest first-pitch name (`predicted`) of each situation on a day.

    Names collect votes, which fade with age: one for each time the pitcher threw them in the
    bucket, fewer for each time in any bucket, and fewer still by their share
    among all pitchers' first pitches in the bucket to that batter side. The
    more is known about a pitcher, the less the wider groups count.
    """
    learned = learned.withColumn("worth", F.pow(F.lit(0.5), F.date_diff(F.lit(day), "game_date") / half_life))
    seen = learned.groupBy("pitcher").agg(F.sum("worth").alias("seen"))
    asked = situations.select(*SITUATION).distinct().join(seen, "pitcher", "left")
    asked = asked.withColumn("weight", BACKOFF / (F.coalesce("seen", F.lit(0)) + BACKOFF))

    def votes(keys: list[str], vote: Column) -> DataFrame:
        counts = learned.groupBy(*keys, "pitch_name").agg(F.sum("worth").alias("n"))
        counts = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(*keys)))
        return asked.join(counts, keys).select(*SITUATION, "pitch_name", vote.alias("vote"))

    every = (
        votes(["pitcher", "bucket"], F.col("n"))
        .unionByName(votes(["pitcher"], F.col("weight") * F.col("n")))
        .unionByName(votes(["bucket", "side"], F.col("weight") * BACKOFF * F.col("share")))
    )
    # Rounded, so that the order in which votes are added up never decides.
    score = F.round(F.sum("vote"), 9)
    scores = every.groupBy(*SITUATION, "pitch_name").agg(score.alias("score"))
    return scores.groupBy(*SITUATION).agg(F.min_by("pitch_name", F.struct(-F.col("score"), F.col("pitch_name"))).alias("predicted"))


def best_half_life(learned: DataFrame, split: dt.date) -> int:
    """The half-life that predicts most of the last days before the split date, from the days before those; the longest among equals."""
    trial = split - dt.timedelta(days=TRIAL_DAYS)
    before, after = learned.where(F.col("game_date") < F.lit(trial)), learned.where(F.col("game_date") >= F.lit(trial))
    right = F.count_if(F.col("predicted") == F.col("pitch_name"))
    results = [after.join(predicted_names(before, after, trial, days), SITUATION).agg(F.struct(right.alias("right"), F.lit(days).alias("days")).alias("result"))
               for days in HALF_LIVES]
    return reduce(DataFrame.unionByName, results).agg(F.max("result").alias("best")).first()["best"]["days"]


def _split_detail(pitches: DataFrame, roster: DataFrame, codes: DataFrame, split: dt.date) -> tuple[DataFrame, DataFrame]:
    """Named detail rows before the split date, and those from it on with the name predicted for them."""
    detail = first_pitch_detail(pitches, roster, codes, carry=("stand",)).where("pitch_name IS NOT NULL")
    detail = materialised(detail.withColumn("side", F.coalesce("stand", F.lit(""))), "first-pitches")
    learned, later = detail.where(F.col("game_date") < F.lit(split)), detail.where(F.col("game_date") >= F.lit(split))
    scored = later.join(predicted_names(learned, later, split, best_half_life(learned, split)), SITUATION, "left")
    # Where nobody has been seen in the bucket and the pitcher is new, the most frequent name of all.
    overall = F.lit(commonest(learned, [], "pitch_name").first()["usual"]).cast("string")
    return learned, scored.withColumn("predicted", F.coalesce("predicted", overall))


def first_pitch_predictor(pitches: DataFrame, roster: DataFrame, codes: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """First pitches from the split date on, each with the name predicted from those before it."""
    _, scored = _split_detail(pitches, roster, codes, split)
    return scored.select("pitcher", "name", "game_pk", "game_date", "bucket", "stand", F.col("pitch_name").alias("actual"),
                         "predicted", F.coalesce(F.col("pitch_name") == F.col("predicted"), F.lit(False)).alias("correct"))


def first_pitch_predictor_accuracy(pitches: DataFrame, roster: DataFrame, codes: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Per bucket, the predictor's accuracy from the split date on, beside that of each pitcher's usual first pitch."""
    learned, scored = _split_detail(pitches, roster, codes, split)
    return accuracy_against_usual(scored, learned, "pitch_name", "bucket")


# -- pitch-code imputer ---------------------------------------------------------------

#: What tells pitch codes apart.
MEASURES = ["release_speed", "release_spin_rate", "pfx_x", "pfx_z"]

#: How many pitches the league's mean and variance of a code count for beside the pitcher's own.
LEAGUE_PITCHES = 2

#: Added to every variance, so that a code seen once still has a width.
LEAST_VARIANCE = 1e-6

#: Log-likelihood of a measured pitch under a code that nobody's measured pitch has had.
NEVER_MEASURED = -50.0


def _measure(name: str) -> Column:
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value)


def code_profiles(coded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each code looks like: one row per pitcher (`own`), and one row for all of them (`league`).

    Both columns are arrays over codes of the number of pitches and each
    measure's mean and variance. A pitcher's are drawn towards the league's
    where they have thrown a code only a few times.
    """
    sums = [agg for m in MEASURES for agg in (F.count(_measure(m)).alias(f"{m}_n"), F.sum(_measure(m)).alias(f"{m}_sum"),
                                              F.sum(_measure(m) * _measure(m)).alias(f"{m}_squares"))]
    own = materialised(coded.groupBy("pitcher", "pitch_type").agg(F.count(F.lit(1)).alias("n"), *sums), "code-profiles")
    totals = [c for c in own.columns if c not in ("pitcher", "pitch_type")]
    league = own.groupBy("pitch_type").agg(*(F.sum(c).alias(c) for c in totals))
    moments = [moment for m in MEASURES for moment in (
        (F.col(f"{m}_sum") / F.nullif(f"{m}_n", F.lit(0))).alias(f"{m}_mean"),
        (F.col(f"{m}_squares") / F.nullif(f"{m}_n", F.lit(0))).alias(f"{m}_square"))]
    league = league.select("pitch_type", "n", *moments)

    def profile(mean: dict[str, Column], square: dict[str, Column]) -> Column:
        fields = [field for m in MEASURES for field in (
            mean[m].alias(f"{m}_mean"), (F.greatest(square[m] - mean[m] * mean[m], F.lit(0.0)) + LEAST_VARIANCE).alias(f"{m}_var"))]
        return F.collect_list(F.struct("pitch_type", "n", *fields))

    drawn = own.join(league.drop("n"), "pitch_type")
    blend = lambda m, total, part: (F.coalesce(total, F.lit(0.0)) + LEAGUE_PITCHES * F.col(part)) / (F.col(f"{m}_n") + LEAGUE_PITCHES)
    by_pitcher = drawn.groupBy("pitcher").agg(profile(
        {m: blend(m, F.col(f"{m}_sum"), f"{m}_mean") for m in MEASURES},
        {m: blend(m, F.col(f"{m}_squares"), f"{m}_square") for m in MEASURES}).alias("own"))
    overall = league.groupBy(F.lit(True).alias("everyone")).agg(profile(
        {m: F.col(f"{m}_mean") for m in MEASURES}, {m: F.col(f"{m}_square") for m in MEASURES}).alias("league"))
    return by_pitcher, overall


def with_likeliest_code(pitches: DataFrame, coded: DataFrame) -> DataFrame:
    """Adds `predicted`: the code that best explains a pitch, learned from the coded pitches.

    A code counts by how often the pitcher throws it and how well the measures
    that the pitch has fit it. Pitches without tracking are judged by the first
    alone, pitchers without coded pitches by the whole league's. Null if there
    are no coded pitches.
    """
    own, league = code_profiles(coded)

    def score(code: Column) -> Column:
        total = F.log(code["n"])
        for m in MEASURES:
            off = _measure(m) - code[f"{m}_mean"]
            fit = -off * off / (2 * code[f"{m}_var"]) - F.log(code[f"{m}_var"]) / 2
            total = total + F.when(_measure(m).isNull(), 0.0).otherwise(F.coalesce(fit, F.lit(NEVER_MEASURED)))
        return F.struct(total.alias("score"), code["pitch_type"].alias("code"))

    rows = pitches.withColumn("everyone", F.lit(True)).join(own, "pitcher", "left").join(F.broadcast(league), "everyone", "left")
    best = F.array_max(F.transform(F.coalesce("own", "league"), score))
    return rows.withColumn("predicted", best["code"]).select(*pitches.columns, "predicted")


def pitch_type_imputer(pitches: DataFrame) -> DataFrame:
    """The key of every pitch delivered without a code, and the code imputed for it."""
    scored = with_likeliest_code(pitches.where("pitch_type IS NULL"), pitches.where("pitch_type IS NOT NULL"))
    return scored.select(*S.PITCH_KEY, "ingested_at", "release_speed", "plate_x", "plate_z", F.col("predicted").alias("imputed_type"))


def imputer_accuracy(pitches: DataFrame, every: int = 5) -> DataFrame:
    """The imputer's accuracy on each `every`-th game, learned from the others, beside that of the pitcher's usual code.

    Pitches with and without release tracking are reported apart.
    """
    coded = pitches.where("pitch_type IS NOT NULL").select("pitcher", "game_pk", "pitch_type", *MEASURES)
    held_out = F.col("game_pk") % every == 0
    learned = coded.where(~held_out)
    scored = with_likeliest_code(coded.where(held_out), learned).withColumn("tracked", F.col("release_speed").isNotNull())
    return accuracy_against_usual(scored, learned, "pitch_type", "tracked")


# -- pitcher clusters -----------------------------------------------------------------

#: k-means rounds after which the job fails rather than return groups that still change.
MOST_ROUNDS = 1000


def fit_pitcher_clusters(pitches: DataFrame, roster: DataFrame, codes: DataFrame, k: int = 4, seed: int = 5):
    """Fit k-means on each rostered pitcher's first-pitch mix; returns (model, mix vectors).

    k-means runs until no center moves (tolerance 0) within a generous
    iteration bound, i.e. until the groups stop changing.
    """
    d = first_pitch_detail(pitches, roster, codes).where(F.col("pitch_name").isNotNull())
    counts = d.groupBy("pitcher", "name", "pitch_name").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("pitcher")))
    shares = materialised(shares, "first-pitch-shares")  # k-means reads them once a round
    names = shares.select("pitch_name").distinct()  # a few dozen
    names = names.withColumn("feature", (F.row_number().over(Window.orderBy("pitch_name")) - 1).cast("int"))
    by_pitcher = shares.join(broadcast_if_small(names), "pitch_name").groupBy("pitcher", "name").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "share"))).alias("mix"),
        F.max(F.struct("share", "pitch_name")).alias("top"))
    every = F.sequence(F.lit(0), F.lit(names.count() - 1))
    features = F.transform(every, lambda n: F.coalesce(F.try_element_at("mix", n), F.lit(0.0)))
    vectors = by_pitcher.select("pitcher", "name", "top", array_to_vector(features).alias("features"))
    distinct = vectors.select("features").distinct().limit(k).count()
    if distinct == 0:
        raise ValueError("no rostered pitcher has a named first pitch to group by")
    model = KMeans(k=max(2, min(k, distinct)), seed=seed, maxIter=MOST_ROUNDS, tol=0.0).fit(vectors)
    if model.summary.numIter >= MOST_ROUNDS:
        raise RuntimeError(f"groups still changed after {MOST_ROUNDS} rounds")
    return model, vectors


def pitcher_mix_clusters(pitches: DataFrame, roster: DataFrame, codes: DataFrame, k: int = 4,
                         seed: int = 5) -> DataFrame:
    """Cluster rostered pitchers by their first-pitch mix (share of each name over all detail rows)."""
    model, vectors = fit_pitcher_clusters(pitches, roster, codes, k, seed)
    return model.transform(vectors).select(
        "pitcher", "name", F.col("prediction").cast("int").alias("cluster"),
        F.col("top.share").alias("top_share"), F.col("top.pitch_name").alias("top_pitch_name"),
    )
