"""Mixes over a few made-up plate appearances, with the answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchlens.plans import audits, mixes

from support import pitches_frame


def pitch(game, at_bat, number, name, inning=1, pitcher=1, batter=None, balls=0, strikes=0, **more):
    return dict(pitcher=pitcher, game_pk=game, game_date=dt.date(2026, 4, game), game_type="R", inning=inning, inning_topbot="Top",
                at_bat_number=at_bat, pitch_number=number, balls=balls, strikes=strikes, batter=batter or at_bat,
                pitch_name=name, pitch_type=None if name is None else "XX", ingested_at=dt.datetime(2026, 5, 1)) | more


@pytest.fixture(scope="module")
def dimensions(spark):
    return (spark.createDataFrame([("Ann", 1), ("Bob", 2)], "name string, pitcher long"),
            spark.createDataFrame([("FF", "Fastball")], "code string, name string"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_next_pitch_skips_unlabelled_and_repeated_ones(spark, dimensions):
    feed = pitches_frame(spark, [
        pitch(1, 1, 1, "Fastball"), pitch(1, 1, 1, "Fastball", ingested_at=dt.datetime(2026, 5, 2)),
        pitch(1, 1, 2, None, strikes=1), pitch(1, 1, 3, "Slider", strikes=2),
        pitch(1, 2, 1, "Fastball"),
        pitch(1, 3, 1, "Fastball"), pitch(1, 3, 2, "Curve", balls=1),
        pitch(2, 1, 1, "Slider"), pitch(2, 1, 2, "Curve", balls=1),
        pitch(3, 1, 1, "Slider"), pitch(3, 1, 4, "Curve", balls=1),
    ])
    assert rows(mixes.second_pitch_mix(feed, *dimensions)) == [
        (1, "Batter_1", "Curve", 2, 66.7), (1, "Batter_1", "Slider", 1, 33.3), (1, "Batter_3", "Curve", 1, 100.0)]


def test_times_faced_count_every_appearance_of_the_batter(spark, dimensions):
    feed = pitches_frame(spark, [
        pitch(1, 1, 1, "Fastball", batter=7), pitch(1, 2, 1, "Fastball", batter=8),
        pitch(1, 3, 1, None, batter=7), pitch(1, 3, 2, "Slider", batter=7, balls=1),  # second time, not at 0-0
        pitch(1, 4, 1, "Fastball", batter=7), pitch(1, 5, 1, "Curve", batter=7, inning=5),
        pitch(2, 1, 1, "Curve", batter=7, inning=6),  # not a start
    ])
    assert rows(mixes.times_through_order_mix(feed, *dimensions)) == [
        (1, 1, "Fastball", 2, 100.0), (1, 3, "Curve", 1, 50.0), (1, 3, "Fastball", 1, 50.0)]


def test_relief_entries_take_the_first_appearance_only(spark, dimensions):
    feed = pitches_frame(spark, [
        pitch(1, 40, 1, None, inning=6), pitch(1, 40, 2, "Slider", inning=6, balls=1), pitch(1, 41, 1, "Fastball", inning=6),
        pitch(2, 50, 1, None, inning=7), pitch(2, 51, 1, "Fastball", inning=7),  # no labelled pitch on entry
        pitch(3, 60, 1, "Curve", inning=8),
        pitch(4, 1, 1, "Fastball"),  # a start
    ])
    assert rows(mixes.relief_entry_first_pitch_mix(feed, *dimensions)) == [(1, "Curve", 1, 50.0), (1, "Slider", 1, 50.0)]


def test_start_counts_list_pitchers_without_games(spark, dimensions):
    feed = pitches_frame(spark, [
        pitch(1, 1, 1, "Fastball"), pitch(2, 1, 1, None), pitch(3, 60, 1, "Curve", inning=8), pitch(4, 1, 1, "Curve", game_type="S")])
    assert rows(audits.start_counts(feed, *dimensions)) == [("Ann", 1, 3, 2, 1), ("Bob", 2, 0, 0, 0)]


def test_ranking_prefers_nine_of_ten_to_one_of_one(spark, dimensions):
    feed = pitches_frame(spark, [pitch(g, 1, 1, "Fastball" if g < 10 else "Curve") for g in range(1, 11)]
                         + [pitch(1, 1, 1, "Slider", pitcher=2, inning_topbot="Bot")])
    got = [(bucket, rank, name, usual, n, share, round(low, 4))
           for bucket, rank, _, name, usual, n, share, low in rows(mixes.predictability_ranking(feed, *dimensions))]
    assert got == [("Batter_1", 1, "Ann", "Fastball", 10, 0.9, 0.5958), ("Batter_1", 2, "Bob", "Slider", 1, 1.0, 0.2065)]
