"""Merged spellings, reconciliation, pregame reports, phases, pooled shares and patterns, against plain versions."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from pitchlens import jobs
from pitchlens.plans import spellings, tendencies
from pitchlens.plans.first_pitch import FIRST_PITCH_DETAIL_SQL
from pitchlens.sources import sinks

from support import assert_same_rows, duck


@pytest.mark.parametrize("size", ["odd", "sf0.1"])
def test_merged_spellings_equal_sql(spark, data_root, size):
    folder = f"{data_root}/{size}"
    assert assert_same_rows(jobs.merge_name_spellings(spark, folder), duck(folder), spellings.MERGE_NAME_SPELLINGS_SQL)


def test_a_game_comes_from_one_spelling_and_a_second_merge_changes_nothing(spark, tmp_path):
    rows = [("J.T. Gin", 1, "Batter_1", "A", "2026-05-01"), ("JT_Gin", 1, "Batter_1", "B", "2026-05-02"), ("JT_Gin", 1, "Batter_2", "B", "2026-05-02"),
            ("J.T. Gin", 2, "Batter_1", "A", "2026-05-03"), ("JT_Gin", 2, "Batter_2", None, "2026-05-03"), ("jt gin", 2, "Batter_3", "C", "2026-05-03"),
            ("JT_Gin", 3, "Batter_1", None, "2026-05-01"), ("Twin", 4, "Batter_1", "A", "2026-05-01"), ("--", 5, "Batter_1", "A", "2026-05-01")]
    archive = spark.createDataFrame(rows, "name string, game_pk long, bucket string, pitch_name string, written_at string").selectExpr(
        "name", "game_pk", "date'2026-04-01' AS game_date", "bucket", "pitch_name", "cast(written_at AS timestamp_ntz) AS written_at")
    roster = spark.createDataFrame([("J.T. Gin", 1), ("T.win", 2), ("Tw in", 3), ("..", 4)], "name string, pitcher long")
    merged = spellings.write_merged_spellings(spark, archive, roster, str(tmp_path / "out"))
    got = sorted((r.name, r.game_pk, r.bucket, r.old_name) for r in merged.collect())
    assert got == [("--", 5, "Batter_1", "--"), ("J.T. Gin", 1, "Batter_1", "JT_Gin"), ("J.T. Gin", 1, "Batter_2", "JT_Gin"),
                   ("J.T. Gin", 2, "Batter_1", "J.T. Gin"), ("J.T. Gin", 3, "Batter_1", "JT_Gin"), ("Twin", 4, "Batter_1", "Twin")]
    assert {r.name for r in sinks.read_detail(spark, str(tmp_path / "out")).collect()} == {"--", "J.T. Gin", "Twin"}
    again = spellings.merged_spellings(merged.drop("old_name").selectExpr("*", "cast(null AS timestamp_ntz) AS written_at"), roster)
    assert sorted((r.name, r.game_pk, r.bucket, r.old_name) for r in again.collect()) == sorted((n, g, b, n) for n, g, b, _ in got)


def plain_cost(games, penalty):
    own = np.sum(games, axis=0)
    return penalty - 2 * sum(c * math.log(c / own.sum()) for c in own if c)


def test_phases_cost_least():
    rng = np.random.default_rng(1)
    for n in (1, 2, 5, 9):
        for _ in range(20):
            games = rng.multinomial(30, rng.dirichlet([0.3] * 4), n) if rng.random() < 0.3 else np.array([rng.multinomial(30, rng.dirichlet([0.5] * 4)) for _ in range(n)])
            penalty = 10 * math.log(games.sum())
            total = lambda cuts: sum(plain_cost(games[a:b], penalty) for a, b in zip([0, *cuts], [*cuts, n]))
            least = min(total(cuts) for k in range(n) for cuts in combinations(range(1, n), k))
            assert math.isclose(total(tendencies.phase_starts(games, penalty)[1:]), least, rel_tol=1e-9)
    steady, changed = np.tile([60, 30, 10], (40, 1)), np.tile([10, 30, 60], (25, 1))
    assert tendencies.phase_starts(steady, 10 * math.log(4000)) == [0]
    assert tendencies.phase_starts(np.concatenate([steady, changed, steady]), 10 * math.log(10500)) == [0, 40, 65]


def test_strength_is_recovered_and_has_a_default(spark):
    rng = np.random.default_rng(4)
    q, rows = np.array([0.5, 0.3, 0.2]), []
    for _ in range(1500):
        counts = rng.multinomial(12, rng.dirichlet(25 * q))
        rows += [(int(c), float(p), 1.0) for c, p in zip(counts, q)] + [(12, 1.0, -1.0)]
    strength = tendencies.pooling_strength(spark.createDataFrame(rows, "count long, q double, sign double"))
    assert 18 < strength < 34
    single = spark.createDataFrame([(3, 1.0, 1.0), (3, 1.0, -1.0)], "count long, q double, sign double")
    assert tendencies.pooling_strength(single) == tendencies.pooling_strength(single.limit(0)) == 10_000
