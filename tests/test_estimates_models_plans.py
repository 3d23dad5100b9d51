"""Estimates within their stated error, models on held-out data, and plan shape."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from pitchlens import jobs
from pitchlens.plans.first_pitch import first_pitch_detail
from pitchlens.plans import estimates, learning, mixes, steps
from pitchlens.sources import tables as tb

from support import duck, pitches_frame


def test_distinct_batters_within_error(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {r["pitcher"]: r["distinct_batters"] for r in jobs.approx_distinct_batters(spark, folder).collect()}
    exact = dict(duck(folder).execute(estimates.APPROX_DISTINCT_BATTERS_EXACT_SQL).fetchall())
    assert got.keys() == exact.keys()
    for pitcher, n in exact.items():
        assert abs(got[pitcher] - n) <= max(1, 0.05 * n), (pitcher, got[pitcher], n)


def test_league_mix_within_error_also_when_sampled(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact = {r[0]: (r[1], r[2]) for r in duck(folder).execute(estimates.APPROX_LEAGUE_PITCH_MIX_EXACT_SQL).fetchall()}
    p, c = tb.read_pitches(spark, folder), tb.read_pitch_codes(spark, folder)
    for fraction in (1.0, 0.5):
        got = {r["pitch_name"]: (r["est_count"], r["est_pct"])
               for r in estimates.approx_league_pitch_mix(p, c, fraction=fraction).collect()}
        for name, (count, pct) in exact.items():
            if pct >= 0.5:
                assert name in got
                assert abs(got[name][1] - pct) <= 0.5
            if pct >= 1 and fraction == 1.0:
                assert abs(got[name][0] - count) <= 0.02 * count


def test_release_speed_quantiles_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = jobs.release_speed_quantiles(spark, folder).toPandas()
    rows = duck(folder).execute(estimates.RELEASE_SPEED_RANKS_SQL).fetchdf()
    groups = {k: np.sort(g.release_speed.values) for k, g in rows.groupby(["pitcher", "pitch_name"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        values = groups[(r.pitcher, r.pitch_name)]
        n = len(values)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(q * n)
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) and min(abs(ranks - exact_rank)) <= slack


def test_imputer_beats_the_usual_code_with_and_without_tracking(spark, data_root):
    pitches = tb.read_pitches(spark, f"{data_root}/sf0.1")
    by_tracked = {r["tracked"]: r for r in jobs.imputer_accuracy(spark, f"{data_root}/sf0.1").collect()}
    assert by_tracked[True]["accuracy"] > 0.85 and by_tracked[True]["accuracy"] > by_tracked[True]["baseline_accuracy"] + 0.3
    assert by_tracked[False]["accuracy"] >= by_tracked[False]["baseline_accuracy"]
    filled = jobs.pitch_type_imputer(spark, f"{data_root}/sf0.1")
    assert filled.count() == pitches.where(F.col("pitch_type").isNull()).count()
    assert filled.where(F.col("imputed_type").isNull()).count() == 0


def test_imputer_accuracy_by_hand(spark):
    def pitch(pitcher, game, code, speed):
        return dict(pitcher=pitcher, game_pk=game, pitch_type=code, release_speed=speed)

    rows = [pitch(1, 1, "FF", 95.0), pitch(1, 1, "FF", 96.0), pitch(1, 2, "FF", 94.0), pitch(1, 2, "CU", 75.0), pitch(1, 3, "CU", 76.0),
            pitch(2, 3, "CU", 74.0), pitch(2, 3, "CU", 77.0),
            pitch(1, 5, "CU", 75.5), pitch(1, 5, "FF", 95.5), pitch(1, 10, "FF", None), pitch(3, 10, "CU", None), pitch(3, 5, "FF", 95.0)]
    got = {tuple(r) for r in learning.imputer_accuracy(pitches_frame(spark, rows)).collect()}
    # Usual codes: FF for pitcher 1; CU (4 of 7 learning rows) for pitcher 3, who has none of their own.
    assert got == {(True, 3, 3, 1.0, 1 / 3), (False, 2, 2, 1.0, 1.0)}
    unlearned = pitches_frame(spark, [pitch(1, 5, "FF", 95.0)])
    assert [tuple(r) for r in learning.imputer_accuracy(unlearned).collect()] == [(True, 1, 0, 0.0, 0.0)]


def test_clusters_are_a_fixed_point(spark, data_root):
    # sf0.1 has pitch names that differ only in case ("Sinker", "SINKER").
    folder = f"{data_root}/sf0.1"
    out = jobs.pitcher_mix_clusters(spark, folder).toPandas()
    assert out.pitcher.is_unique and len(out) > 0
    p, r, c = tb.read_pitches(spark, folder), tb.read_roster(spark, folder), tb.read_pitch_codes(spark, folder)
    model, vectors = learning.fit_pitcher_clusters(p, r, c)
    centers = np.array(model.clusterCenters())
    assigned = {row["pitcher"]: row["cluster"] for row in out.to_dict("records")}
    for row in vectors.select("pitcher", "features").collect():
        x = row["features"].toArray()
        nearest = int(np.argmin(((centers - x) ** 2).sum(axis=1)))
        assert nearest == assigned[row["pitcher"]]


def test_predictor_scores_later_games_better_than_the_commonest_name(spark, data_root):
    folder = f"{data_root}/sf0.1"
    out = jobs.first_pitch_predictor(spark, folder).toPandas()
    detail = jobs.first_pitch_detail(spark, folder).toPandas()
    detail = detail[detail.pitch_name.notna()]
    assert len(out) > 50 and out.predicted.notna().all()
    first_test_day = out.game_date.min()
    train = detail[detail.game_date < first_test_day]
    assert len(train) > len(out)
    commonest = train.pitch_name.value_counts().index[0]
    baseline = (out.actual == commonest).mean()
    assert out.correct.mean() > baseline + 0.05
    report = jobs.first_pitch_predictor_accuracy(spark, folder).toPandas()
    assert report.held_out.sum() == len(out) and report.correct.sum() == out.correct.sum()
    assert report.correct.sum() >= (report.baseline_accuracy * report.held_out).sum()


def test_feed_is_scanned_at_most_twice(spark, small):
    tables = tb.read_pitches(spark, small), tb.read_roster(spark, small), tb.read_pitch_codes(spark, small)
    assert _plan(mixes.first_pitch_vs_overall(*tables)).split("Initial Plan")[-1].count("pitches.parquet") <= 2
    assert _plan(steps.ordered_outputs(*tables)).count("pitches.parquet") == 0  # reads the written detail


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_shape(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(first_pitch_detail(tb.read_pitches(spark, small), tb.read_roster(spark, small),
                                        tb.read_pitch_codes(spark, small)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    fact_scans = plan.count("pitches.parquet")
    assert fact_scans == 1
    # Pitches are pre-aggregated per PA before any exchange (repeated deliveries
    # collapse map-side); PA rows are then repartitioned once by (pitcher, game_pk).
    assert "partial_max" in plan
    assert plan.count("REPARTITION_BY_COL") == 1
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert "EqualTo(game_type,R)" in plan and "GreaterThanOrEqual(game_date" in plan
    assert plan.count("BroadcastExchange") == 3
