"""Per-name CSV outputs, refresh behaviour and tolerant extract ingest.

Names, ids and CSV bodies below are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitchlens import schema as S
from pitchlens.plans import refresh
from pitchlens.session import fresh_folder
from pitchlens.sources import sinks
from pitchlens.sources import tables as tb

NAMES = ["J.T. Doe", "JT_Doe", "Zoë Ñame", "Anne-Marie O'Neil", "Comma, Name"]


def _detail(spark):
    rows = []
    for i, name in enumerate(NAMES):
        for g in range(3):
            for ab in (3, 1):
                rows.append((100 + i, name, 5000 + g, dt.date(2026, 5, 3 - g), ab, "Batter_1",
                             'Say "hi", ok' if ab == 1 else None))
    schema = "pitcher long, name string, game_pk long, game_date date, at_bat_number int, bucket string, pitch_name string"
    return spark.createDataFrame(rows, schema)


def test_detail_round_trip_keeps_names_order_and_quoting(spark):
    root = fresh_folder(spark, "t-detail")
    detail = _detail(spark)
    sinks.write_detail(detail, root)
    back = sinks.read_detail(spark, root).toPandas()
    assert sorted(back.name.unique()) == sorted(NAMES)
    for name in NAMES:
        rows = back[back.name == name].sort_values("position")
        assert rows.position.tolist() == list(range(1, 7))
        # date ascending, then game, then latest PA first (ab 3 before ab 1)
        assert rows.game_date.tolist() == sorted(rows.game_date.tolist())
        assert rows.pitch_name.tolist()[:2] == [None, 'Say "hi", ok']
    files = glob.glob(f"{root}/name=*/*.csv")
    assert len(files) == len(NAMES)
    with open(files[0], newline="", encoding="utf-8") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == S.DETAIL_FILE_COLUMNS
    assert len(lines) == 7


def test_rewrite_replaces_only_names_with_new_rows(spark):
    root = fresh_folder(spark, "t-refresh")
    sinks.write_detail(_detail(spark), root)
    new = _detail(spark).where(F.col("name") == "J.T. Doe").where(F.col("game_pk") == 5000)
    sinks.write_detail(new, root)
    back = sinks.read_detail(spark, root).toPandas()
    assert len(back[back.name == "J.T. Doe"]) == 2
    for other in NAMES[1:]:
        assert len(back[back.name == other]) == 6


def test_season_run_is_idempotent_and_outputs_agree(spark, medium):
    p, r, c = tb.read_pitches(spark, medium), tb.read_roster(spark, medium), tb.read_pitch_codes(spark, medium)
    root = fresh_folder(spark, "t-season")
    refresh.season_run(spark, p, r, c, root)
    first = refresh.read_back_summary(spark, root, r).toPandas()
    refresh.season_run(spark, p, r, c, root)
    second = refresh.read_back_summary(spark, root, r).toPandas()
    cols = list(first.columns)
    assert first.sort_values(cols).values.tolist() == second.sort_values(cols).values.tolist()
    detail = sinks.read_detail(spark, refresh.detail_root(root))
    replay = detail.where(F.col("pitch_name").isNotNull()).groupBy("name", "bucket", "pitch_name").count().toPandas()
    merged = replay.merge(first, on=["name", "bucket", "pitch_name"], suffixes=("_detail", "_summary"))
    assert len(merged) == len(first) == len(replay)
    assert (merged.count_detail == merged.count_summary).all()


# -- extracts ------------------------------------------------------------------

HEADER = "pitch_type,game_date,pitcher,game_pk,at_bat_number,pitch_number,inning,inning_topbot,balls,strikes,des,pitch_name"


def test_spelling_variants_match_plain_normalisation(spark, medium):
    import unicodedata

    from pitchlens import jobs

    def norm(s):
        d = unicodedata.normalize("NFKD", s)
        return "".join(c for c in "".join(ch for ch in d if not unicodedata.combining(ch)).lower() if "a" <= c <= "z")

    roster = {r["name"] for r in tb.read_roster(spark, medium).collect()}
    archive = {r["name"] for r in tb.read_detail_archive(spark, medium).collect()}
    groups = {}
    for name in roster | archive:
        groups.setdefault(norm(name), set()).add(name)
    want = {k: (sorted(v), sum(1 for n in v if n in roster)) for k, v in groups.items() if len(v) >= 2}
    got = {r["norm"]: (list(r["names"]), r["on_roster"]) for r in jobs.spelling_variants(spark, medium).collect()}
    assert got == want
