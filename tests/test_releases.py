"""Published reports: both outputs change together, and a stopped run changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchlens import jobs
from pitchlens.plans import releases
from pitchlens.plans.refresh import SEASON_REFRESH_SQL
from pitchlens.session import fresh_folder

from support import assert_same_rows, duck


def _detail(spark, *rows):
    rows = [(name, game, dt.date(2026, 5, 1), 1, "Batter_1", pitch) for name, game, pitch in rows]
    return spark.createDataFrame(rows, "name string, game_pk long, game_date date, at_bat_number int, bucket string, pitch_name string")


def _seen(spark, root):
    detail = sorted((r.name, r.game_pk, r.pitch_name or "") for r in releases.published_detail(spark, root).collect())
    summary = sorted((r.name, r.pitch_name, r["count"]) for r in releases.published_summary(spark, root).collect())
    return detail, summary


def test_published_season_equals_a_refresh(spark, small):
    assert assert_same_rows(jobs.published_season_summary(spark, small), duck(small), SEASON_REFRESH_SQL) > 0


@pytest.mark.parametrize("stopped_in", ["write_detail", "write_summary"])
def test_a_run_stopped_between_its_writes_leaves_the_old_pair(spark, monkeypatch, stopped_in):
    root = fresh_folder(spark, "t-published")
    releases.publish(spark, _detail(spark, ("A", 1, "Slider"), ("B", 2, "Sinker")), root)
    before = _seen(spark, root)
    assert before == ([("A", 1, "Slider"), ("B", 2, "Sinker")], [("A", "Slider", 1), ("B", "Sinker", 1)])
    new = _detail(spark, ("A", 1, "Cutter"), ("A", 3, "Cutter"))

    write = getattr(releases, stopped_in)

    def write_then_stop(*args):
        write(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(releases, stopped_in, write_then_stop)
        releases.publish(spark, new, root)
    assert _seen(spark, root) == before
    releases.publish(spark, new, root)
    assert _seen(spark, root) == ([("A", 1, "Cutter"), ("A", 3, "Cutter"), ("B", 2, "Sinker")], [("A", "Cutter", 2), ("B", "Sinker", 1)])


def test_a_name_whose_pitches_lost_their_names_has_no_summary(spark):
    root = fresh_folder(spark, "t-published")
    releases.publish(spark, _detail(spark, ("A", 1, "Slider")), root)
    releases.publish(spark, _detail(spark, ("A", 1, None)), root)
    assert _seen(spark, root) == ([("A", 1, "")], [])
    releases.publish(spark, _detail(spark).limit(0), root)
    assert _seen(spark, root) == ([("A", 1, "")], [])
