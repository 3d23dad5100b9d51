"""Hand-written edge cases for the report's rules.

Pitchers 1 and 2 are rostered; each row states the bucket and name it must
produce (or none). Names such as "J.T. Doe" are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import io

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitchlens.functions.labels import DEFAULT_PITCH_CODES, WHITESPACE, clean_label
from pitchlens.functions.shares import round_pct, unrounded_share
from pitchlens.plans.first_pitch import first_pitch_detail, first_pitch_summary
from pitchlens import schema as S

from support import pitches_frame

CASES = """\
pitcher,game_pk,game_date,game_type,inning,inning_topbot,at_bat_number,pitch_number,balls,strikes,pitch_type,pitch_name,want_bucket,want_name,case
1,1,2026-04-01,R,1,Top,1,1,0,0,FF,4-Seam Fastball,Batter_1,4-Seam Fastball,normal start
1,1,2026-04-01,R,1,Top,1,2,0,1,SL,Slider,,,second pitch
1,1,2026-04-01,R,1,Top,2,1,0,0,SI,Sinker,Batter_2,Sinker,dense rank rather than rank
1,1,2026-04-01,R,1,Top,3,1,0,0,CH,Changeup,Batter_3,Changeup,normal start
1,1,2026-04-01,R,1,Top,4,1,0,0,FF,4-Seam Fastball,,,fourth batter
1,1,2026-04-01,R,2,Top,9,1,0,0,CU,Curveball,Inning_2_leadoff,Curveball,slot 1 is shadowed
1,1,2026-04-01,R,3,Top,16,1,0,0,SL,Slider,Inning_3_leadoff,Slider,normal start
1,1,2026-04-01,R,4,Top,23,1,0,0,FF,4-Seam Fastball,,,slot 3
1,2,2026-04-06,R,1,Top,1,1,0,0,,,,,unnamed pitch
1,2,2026-04-06,R,1,Top,1,2,1,0,FF,4-Seam Fastball,,,first named pitch is at 1-0
1,2,2026-04-06,R,1,Top,2,1,0,0,FF,,,,a code does not rescue a null name
1,2,2026-04-06,R,1,Top,2,2,0,0,SI,Sinker,Batter_2,Sinker,pitch 2 is first and still 0-0
1,2,2026-04-06,R,2,Top,8,1,0,0,,,,,wholly unnamed PA keeps its rank
1,2,2026-04-06,R,2,Top,9,1,0,0,FF,4-Seam Fastball,,,not promoted to leadoff
1,2,2026-04-06,R,3,Top,15,1,0,0,CU,Curveball,Inning_3_leadoff,Curveball,slot 0
1,2,2026-04-06,R,4,Top,22,1,0,0,SL,Slider,Leadoff_2nd_PA,Slider,slot 1 in inning 4
1,3,2026-04-11,R,2,Top,7,1,0,0,FF,4-Seam Fastball,,,no first-inning row
1,4,2026-03-10,S,1,Top,1,1,0,0,FF,4-Seam Fastball,,,not regular season
1,5,2026-04-16,R,1,Top,1,1,0,0,SI,Sinker,Batter_1,Sinker,starter leaves early
2,5,2026-04-16,R,1,Top,2,1,0,0,SL,Slider,Batter_1,Slider,first-inning reliever
1,6,2026-04-21,R,1,Bot,4,1,0,0,FS,<sp>,Batter_1,Splitter,blank name and known code
1,6,2026-04-21,R,1,Bot,5,1,0,0,ZZ,<sp>,Batter_2,ZZ,unknown code passes through
1,6,2026-04-21,R,1,Bot,6,1,0,0,,<sp>,Batter_3,,in detail but not in summary
1,6,2026-04-21,R,2,Bot,11,1,0,0,FF,<sp>Slider<sp>,Inning_2_leadoff,Slider,trimmed name beats the code
1,6,2026-04-21,R,3,Bot,18,1,,0,FF,4-Seam Fastball,,,null count is not 0-0
1,7,2025-09-01,R,1,Top,1,1,0,0,FF,4-Seam Fastball,,,outside the date range
1,8,2026-12-31,R,1,Top,1,1,0,0,FF,4-Seam Fastball,Batter_1,4-Seam Fastball,upper bound is inclusive
1,9,2027-01-01,R,1,Top,1,1,0,0,FF,4-Seam Fastball,,,past the upper bound
3,8,2026-04-01,R,1,Top,1,1,0,0,FF,4-Seam Fastball,,,not on the roster
"""


def _cases() -> pd.DataFrame:
    df = pd.read_csv(io.StringIO(CASES), dtype=str, keep_default_na=False)
    for c in ("pitch_name",):
        df[c] = df[c].str.replace("<sp>", " ")
    return df


def _feed(spark):
    rows = []
    for r in _cases().itertuples(index=False):
        def i(v):
            return int(v) if v != "" else None
        rows.append({
            "pitcher": int(r.pitcher), "game_pk": int(r.game_pk),
            "game_date": dt.date.fromisoformat(r.game_date), "game_type": r.game_type,
            "inning": int(r.inning), "inning_topbot": r.inning_topbot, "at_bat_number": int(r.at_bat_number),
            "pitch_number": int(r.pitch_number), "balls": i(r.balls), "strikes": i(r.strikes),
            "pitch_type": r.pitch_type or None, "pitch_name": None if r.pitch_name == "" else r.pitch_name,
            "ingested_at": dt.datetime(2026, 12, 31),
        })
    return pitches_frame(spark, rows)


@pytest.fixture()
def tables(spark):
    roster = spark.createDataFrame([("J.T. Doe", 1), ("Zoë Accent-Name", 2)], S.ROSTER)
    codes = spark.createDataFrame(DEFAULT_PITCH_CODES, S.PITCH_CODES)
    return _feed(spark), roster, codes


def test_every_case_gets_its_bucket_and_name(tables):
    detail = first_pitch_detail(*tables).toPandas()
    want = _cases()
    want = want[want.want_bucket != ""]
    got = {(r.pitcher, r.game_pk, r.at_bat_number): (r.bucket, r.pitch_name) for r in detail.itertuples()}
    expected = {
        (int(r.pitcher), int(r.game_pk), int(r.at_bat_number)): (r.want_bucket, r.want_name or None)
        for r in want.itertuples()
    }
    assert got == expected
    assert len(detail) == 15


def test_summary_leaves_null_names_out(tables):
    summary = first_pitch_summary(*tables).toPandas()
    b3 = summary[(summary.pitcher == 1) & (summary.bucket == "Batter_3")]
    assert b3[["pitch_name", "count", "pct"]].values.tolist() == [["Changeup", 1, 100.0]]
    assert summary["count"].sum() == 14
    names = set(summary.name)
    assert names == {"J.T. Doe", "Zoë Accent-Name"}


@pytest.mark.parametrize("count,total,want", [(1, 16, 6.2), (3, 16, 18.8), (23, 80, 28.7), (17, 2000, 0.8),
                                             (1, 3, 33.3), (2, 3, 66.7), (1, 1, 100.0)])
def test_half_even_rounding(spark, count, total, want):
    df = spark.createDataFrame([(count, total)], "c long, t long")
    got = df.select(round_pct(unrounded_share(F.col("c"), F.col("t"))).alias("p")).first()["p"]
    assert got == want


def test_rounding_matches_numpy_over_many_pairs(spark):
    import numpy as np
    ids = spark.range(300 * 300)
    df = ids.select((F.col("id") % 300 + 1).alias("c"), (F.col("id") / 300 + 1).cast("long").alias("t"))
    df = df.where("c <= t")
    got = df.select("c", "t", round_pct(unrounded_share(F.col("c"), F.col("t"))).alias("p")).toPandas()
    assert len(got) == 300 * 301 // 2
    want = np.round(got.c / got.t * 100, 1)
    assert (got.p.values == want.values).all()


def test_clean_label_strips_every_python_whitespace(spark):
    assert len(WHITESPACE) == 29
    assert set(WHITESPACE) == {chr(i) for i in range(0x110000) if chr(i).isspace()}
    raw = [WHITESPACE + "Sinker" + WHITESPACE, " ", "\u200b", "\u3000Split-Finger\xa0", "Two  Words", "", "\x1c"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r["c"] for r in df.select(clean_label("raw").alias("c")).collect()]
    assert got == [r.strip() or None for r in raw]


def test_roster_with_repeated_name_fails(spark, tables):
    pitches, _, codes = tables
    roster = spark.createDataFrame([("Same Name", 1), ("Same Name", 2)], S.ROSTER)
    with pytest.raises(Exception, match="roster repeats the name"):
        first_pitch_detail(pitches, roster, codes).collect()


def test_roster_with_id_under_two_names_fails(spark, tables):
    pitches, _, codes = tables
    roster = spark.createDataFrame([("One", 1), ("Other", 1)], S.ROSTER)
    with pytest.raises(Exception, match="under more than one name"):
        first_pitch_detail(pitches, roster, codes).collect()


def test_null_sequence_key_fails_with_message(spark, tables):
    _, roster, codes = tables
    bad = pitches_frame(spark, [{"pitcher": 1, "game_pk": 1, "game_date": dt.date(2026, 5, 1), "game_type": "R",
                                 "inning": 1, "inning_topbot": "Top", "at_bat_number": None, "pitch_number": 1,
                                 "balls": 0, "strikes": 0, "pitch_type": "FF", "pitch_name": "4-Seam Fastball"}])
    with pytest.raises(Exception, match="null at_bat_number"):
        first_pitch_detail(bad, roster, codes).collect()


def test_repeated_deliveries_count_once(spark, tables):
    pitches, roster, codes = tables
    once = first_pitch_summary(pitches, roster, codes).toPandas()
    twice = first_pitch_summary(pitches.unionByName(pitches), roster, codes).toPandas()
    cols = ["pitcher", "bucket", "pitch_name", "count", "pct"]
    assert once.sort_values(cols)[cols].values.tolist() == twice.sort_values(cols)[cols].values.tolist()


def test_code_only_feed_labels_by_code(spark, tables):
    pitches, roster, codes = tables
    detail = first_pitch_detail(pitches.drop("pitch_name"), roster, codes).toPandas()
    # Without names, the PA in game 2 whose first pitch is unnamed but coded now opens at 0-0.
    b = {(r.game_pk, r.at_bat_number): r.pitch_name for r in detail.itertuples() if r.pitcher == 1}
    assert b[(2, 2)] == "4-Seam Fastball"
    assert b[(6, 4)] == "Splitter"
