"""The report from stored plate appearances equals the report over all pitches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchlens import jobs
from pitchlens.plans import deliveries
from pitchlens.plans.first_pitch import FIRST_PITCH_SUMMARY_SQL, first_pitch_detail
from pitchlens.session import fresh_folder
from pitchlens.sources import tables as tb

from support import assert_same_rows, duck, pitches_frame


def _same(a, b):
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("drop", [[], ["pitch_name"]])
def test_any_split_into_deliveries_gives_the_full_report(spark, medium, drop):
    pitches = tb.read_pitches(spark, medium).drop(*drop)
    roster, codes = tb.read_roster(spark, medium), tb.read_pitch_codes(spark, medium)
    store = fresh_folder(spark, "t-store")
    # Split by pitch, so that most plate appearances are spread over deliveries; the last comes twice.
    part = F.pmod(F.xxhash64("game_pk", "at_bat_number", "pitch_number", "ingested_at"), F.lit(3))
    for n in (2, 0, 1, 1):
        deliveries.add_delivery(store, pitches.where(part == n))
    _same(deliveries.stored_detail(spark, store, roster, codes), first_pitch_detail(pitches, roster, codes))
    spring = (dt.date(2025, 2, 1), dt.date(2025, 6, 1), None)
    _same(deliveries.stored_detail(spark, store, roster, codes, *spring), first_pitch_detail(pitches, roster, codes, *spring))


def test_outputs_kept_from_deliveries_equal_the_summary(spark, small):
    assert assert_same_rows(jobs.delivery_refresh(spark, small), duck(small), FIRST_PITCH_SUMMARY_SQL) > 0


def test_a_pitch_without_number_is_refused(spark):
    roster = spark.createDataFrame([("A", 1)], "name string, pitcher long")
    codes = spark.createDataFrame([("FF", "4-Seam")], "code string, name string")
    row = {"pitcher": 1, "game_pk": 1, "game_type": "R", "game_date": dt.date(2026, 5, 4), "inning": 1, "inning_topbot": "Top",
           "at_bat_number": 1, "balls": 0, "strikes": 0, "pitch_type": "FF", "pitch_name": "Fastball"}
    store = fresh_folder(spark, "t-store")
    deliveries.add_delivery(store, pitches_frame(spark, [row | {"pitch_number": 1}, row]))
    with pytest.raises(Exception, match="null pitch_number"):
        deliveries.stored_detail(spark, store, roster, codes).collect()
