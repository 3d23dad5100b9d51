"""Streaming jobs: any batching and order, restarts, and equality with the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pitchlens.plans.first_pitch import first_pitch_summary
from pitchlens.session import fresh_folder
from pitchlens.sources import tables as tb
from pitchlens.streaming import summary as ss


def _split(spark, df, parts: int, seed: int) -> str:
    """Write `df` as `parts` files in a shuffled order (one file per micro-batch)."""
    folder = fresh_folder(spark, "t-stream-src")
    shuffled = df.withColumn("__r", F.rand(seed)).orderBy("__r").drop("__r")
    shuffled.repartition(parts).write.parquet(folder)
    return folder


def _sorted(pdf, cols):
    return pdf.sort_values(cols)[cols].values.tolist()


def test_streaming_summary_equals_batch_after_restart(spark, medium):
    pitches = tb.read_pitches(spark, medium)
    roster, codes = tb.read_roster(spark, medium), tb.read_pitch_codes(spark, medium)
    source = _split(spark, pitches, 5, seed=3)
    files = sorted(f for f in os.listdir(source) if f.endswith(".parquet"))
    state_root, checkpoint = fresh_folder(spark, "t-ss"), fresh_folder(spark, "t-ss-cp")
    # First run sees part of the feed, then the stream is restarted with the same checkpoint.
    landing = fresh_folder(spark, "t-landing")
    os.makedirs(landing)
    for f in files[:2]:
        os.link(f"{source}/{f}", f"{landing}/{f}")
    ss.stream_first_pitch_summary(spark, landing, roster, codes, state_root, checkpoint,
                                  max_files_per_trigger=1).awaitTermination()
    for f in files[2:]:
        os.link(f"{source}/{f}", f"{landing}/{f}")
    ss.stream_first_pitch_summary(spark, landing, roster, codes, state_root, checkpoint,
                                  max_files_per_trigger=1).awaitTermination()
    got = ss.read_summary_state(spark, ss.SummaryState(state_root)).toPandas()
    want = first_pitch_summary(pitches, roster, codes).toPandas()
    cols = ["pitcher", "name", "bucket", "pitch_name", "count", "pct"]
    assert len(got) > 0
    assert _sorted(got, cols) == _sorted(want, cols)
    # Each batch emits the new summary rows of the pitchers it touched; the
    # latest emission of every pitcher is that pitcher's final summary.
    updates = spark.read.parquet(ss.SummaryState(state_root).updates).toPandas()
    assert updates.batch.nunique() == len(files)
    last = updates[updates.batch == updates.groupby("pitcher").batch.transform("max")]
    assert _sorted(last, cols) == _sorted(got, cols)


def _game(spark, date, delivered, **changes):
    """Three plate appearances of a start, all at 0-0; made up for the test."""
    base = {"pitcher": 1, "game_pk": 10, "game_type": "R", "inning": 1, "inning_topbot": "Top", "pitch_number": 1, "balls": 0, "strikes": 0,
            "pitch_type": "FF", "pitch_name": "Fastball", "game_date": dt.date(2026, 5, date), "ingested_at": dt.datetime(2026, 5, delivered)}
    return [base | {"at_bat_number": n} | changes for n in ([changes["at_bat_number"]] if changes else [1, 2, 3])]
