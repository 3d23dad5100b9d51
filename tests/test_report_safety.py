"""What must hold when a run meets bad rosters, cut-off extracts or unnamed pitches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchlens import jobs
from pitchlens.plans import refresh
from pitchlens.plans.first_pitch import first_pitch_detail
from pitchlens.session import fresh_folder
from pitchlens.sources import sinks, tables


def report_tables(spark, folder):
    return tables.read_pitches(spark, folder), tables.read_roster(spark, folder), tables.read_pitch_codes(spark, folder)


@pytest.mark.parametrize("job", ["pitch_mix_count", "bucket_share", "first_pitch_mix_by_stand", "first_pitch_mix_by_season", "second_pitch_mix"])
def test_id_under_two_names_fails(spark, small, job, monkeypatch):
    read = tables.read_roster
    monkeypatch.setattr(tables, "read_roster", lambda *a: read(*a).union(read(*a).withColumn("name", F.concat("name", F.lit("_2")))))
    with pytest.raises(Exception, match="under more than one name"):
        getattr(jobs, job)(spark, small).collect()


def test_null_pitcher_fails(spark, small):
    pitches, roster, codes = report_tables(spark, small)
    odd = pitches.limit(1).withColumn("pitcher", F.lit(None).cast("long")).withColumn("game_type", F.lit("R")).withColumn("game_date", F.lit(dt.date(2026, 5, 1)))
    with pytest.raises(Exception, match="null pitcher"):
        first_pitch_detail(pitches.unionByName(odd), roster, codes).collect()


def test_name_without_named_pitches_loses_its_summary(spark):
    root = fresh_folder(spark, "t-consistent")
    row = "pitcher long, name string, game_pk long, game_date date, at_bat_number int, bucket string, pitch_name string"
    day = dt.date(2026, 5, 1)
    refresh.write_outputs(spark, spark.createDataFrame([(1, "A_B", 1, day, 1, "Batter_1", "Sinker"), (2, "C_D", 1, day, 2, "Batter_1", "Slider")], row), root)
    refresh.write_outputs(spark, spark.createDataFrame([(1, "A_B", 2, day, 1, "Batter_1", None)], row), root)
    assert [r.name for r in sinks.read_summary(spark, refresh.summary_root(root)).collect()] == ["C_D"]
    assert sorted((r.name, r.game_pk) for r in sinks.read_detail(spark, refresh.detail_root(root)).collect()) == [("A_B", 2), ("C_D", 1)]


def test_names_survive_a_csv_round_trip(spark):
    root = fresh_folder(spark, "t-quoting")
    names = [" padded ", "two\nlines", 'a "quoted", name', "plain"]
    row = "name string, game_pk long, game_date date, at_bat_number int, bucket string, pitch_name string"
    sinks.write_detail(spark.createDataFrame([("A_B", n, dt.date(2026, 5, 1), 1, "Batter_1", p) for n, p in enumerate(names)], row), root)
    assert [r.pitch_name for r in sinks.read_detail(spark, root).orderBy("position").collect()] == names


def test_season_run_reports_every_roster_entry(spark, medium):
    out = fresh_folder(spark, "t-season")
    report = {r.name: r for r in jobs.season_run(spark, medium, out, dt.date(2026, 3, 1), dt.date(2026, 12, 31)).collect()}
    detail = jobs.first_pitch_detail(spark, medium).groupBy("name").agg(F.count("*").alias("n"), F.count("pitch_name").alias("named")).collect()
    assert len(report) == tables.read_roster(spark, medium).count()
    assert {r.name: (r.n, r.named) for r in detail} == {n: (r.detail_rows, r.named_rows) for n, r in report.items() if r.outcome == "written"}
    assert all(r.detail_rows == 0 for r in report.values() if r.outcome != "written")
