"""Properties of the report: independent of input order, partitioning and other pitchers' rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchlens.plans.first_pitch import first_pitch_detail, first_pitch_summary
from pitchlens.sources import tables as tb

COLS = ["pitcher", "name", "bucket", "pitch_name", "count", "pct"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def test_summary_ignores_order_and_partitioning(spark, medium):
    p, r, c = tb.read_pitches(spark, medium), tb.read_roster(spark, medium), tb.read_pitch_codes(spark, medium)
    want = _rows(first_pitch_summary(p, r, c))
    shuffled = p.withColumn("__k", F.rand(17)).repartition(13, "__k").drop("__k")
    assert _rows(first_pitch_summary(shuffled, r, c)) == want
    assert _rows(first_pitch_summary(p.coalesce(1), r, c)) == want


def test_other_pitchers_in_the_same_games_change_nothing(spark, medium):
    p, r, c = tb.read_pitches(spark, medium), tb.read_roster(spark, medium), tb.read_pitch_codes(spark, medium)
    want = _rows(first_pitch_summary(p, r, c))
    # A made-up unrostered pitcher who threw every pitch of the feed again, in the same games and PAs.
    twin = p.withColumn("pitcher", F.lit(999_999_999).cast("long"))
    assert _rows(first_pitch_summary(p.unionByName(twin), r, c)) == want


def test_each_pa_has_at_most_one_detail_row_and_counts_add_up(spark, medium):
    p, r, c = tb.read_pitches(spark, medium), tb.read_roster(spark, medium), tb.read_pitch_codes(spark, medium)
    detail = first_pitch_detail(p, r, c)
    assert detail.groupBy("pitcher", "game_pk", "at_bat_number").count().where("count > 1").count() == 0
    assert detail.groupBy("pitcher", "game_pk", "bucket").count().where("count > 1").count() == 0
    named = detail.where(F.col("pitch_name").isNotNull()).count()
    total = first_pitch_summary(p, r, c).agg(F.sum("count")).first()[0]
    assert named == total
