"""The first-pitch summary maintained from a stream of pitch rows.

Late and repeated rows are never dropped: a late row can change which
pitch is a PA's first, whether a game is a start, and every share of its
bucket. Everything the report computes for a pitcher's game depends only
on that (pitcher, game)'s rows, so each micro-batch:

1. lands its rows (one folder per batch id, overwritten on replay);
2. finds the (pitcher, game) pairs it touches in the report's scope;
3. recomputes the detail of those games from all their landed rows, found
   by the dates they were ever delivered under (a correction can move a
   pitch to another date; partition pruning leaves out all other dates);
4. rewrites the detail state of the touched pitchers (old detail minus the
   touched games, plus the new detail) and their summary state, both
   partitioned by pitcher;
5. appends the touched pitchers' new summary rows to an updates log.

Each step is idempotent, so a batch replayed after a restart leaves the
same state, and after the whole feed is consumed the summary state equals
the batch report over the whole feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitchlens import schema as S
from pitchlens.operators.joins import broadcast_if_small, restrict_to_roster
from pitchlens.plans.first_pitch import first_pitch_detail, summary_from_detail
from pitchlens.sources.tables import in_date_range, regular_season
from pitchlens.streaming.state import live, read_state, replace_partitions, with_tombstones
from pitchlens.streaming.upsert import dates_of_games

DETAIL_STATE = T.StructType(
    [
        T.StructField("pitcher", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("game_pk", T.LongType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("at_bat_number", T.IntegerType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("pitch_name", T.StringType()),
    ]
)
SUMMARY_STATE = T.StructType(
    [
        T.StructField("pitcher", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("pitch_name", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("pct", T.DoubleType()),
    ]
)
LANDED = T.StructType(list(S.PITCHES.fields) + [T.StructField("batch", T.LongType())])


class SummaryState:
    """Folders of the streaming summary's state under one root."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.landed = f"{root}/landed"
        self.detail = f"{root}/detail"
        self.summary = f"{root}/summary"
        self.updates = f"{root}/updates"


def apply_batch(spark: SparkSession, state: SummaryState, batch: DataFrame, batch_id: int,
                roster: DataFrame, codes: DataFrame, start: dt.date | None = S.DEFAULT_START,
                end: dt.date | None = S.DEFAULT_END) -> None:
    """Fold one micro-batch of pitch rows into the summary state."""
    batch = batch.select(*S.PITCHES.fieldNames())
    batch.write.mode("overwrite").partitionBy("game_date").parquet(f"{state.landed}/batch={batch_id}")

    in_scope = restrict_to_roster(regular_season(batch).where(in_date_range(start, end)), roster)
    games = in_scope.select("pitcher", "game_pk", "game_date").distinct()
    pitchers = broadcast_if_small(games.select("pitcher").distinct())
    game_keys = games.select("pitcher", "game_pk")

    landed = read_state(spark, state.landed, LANDED).drop("batch")
    dates = broadcast_if_small(dates_of_games(landed, games, ["pitcher", "game_pk"]))
    rows = landed.join(dates, "game_date", "left_semi").join(game_keys, ["pitcher", "game_pk"], "left_semi")
    new_detail = first_pitch_detail(rows, roster, codes, start, end).select(*DETAIL_STATE.fieldNames())

    current = live(read_state(spark, state.detail, DETAIL_STATE), "bucket").join(pitchers, "pitcher", "left_semi")
    kept = current.join(game_keys, ["pitcher", "game_pk"], "left_anti")
    detail = with_tombstones(kept.unionByName(new_detail), pitchers, "pitcher", "bucket")
    replace_partitions(spark, detail, state.detail, "pitcher")

    touched_detail = live(read_state(spark, state.detail, DETAIL_STATE), "bucket").join(pitchers, "pitcher", "left_semi")
    summary = summary_from_detail(touched_detail).select(*SUMMARY_STATE.fieldNames())
    replace_partitions(spark, with_tombstones(summary, pitchers, "pitcher", "bucket"), state.summary, "pitcher")
    summary.write.mode("overwrite").parquet(f"{state.updates}/batch={batch_id}")


def read_summary_state(spark: SparkSession, state: SummaryState) -> DataFrame:
    return live(read_state(spark, state.summary, SUMMARY_STATE), "bucket").select(*SUMMARY_STATE.fieldNames())


def stream_first_pitch_summary(spark: SparkSession, source: str, roster: DataFrame, codes: DataFrame,
                               state_root: str, checkpoint: str,
                               max_files_per_trigger: int | None = None,
                               file_glob: str | None = None) -> StreamingQuery:
    """Start the streaming summary over landed pitch files; runs until the source is drained."""
    state = SummaryState(state_root)
    reader = spark.readStream.schema(S.PITCHES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, state, batch, batch_id, roster, codes)

    return (
        reader.parquet(source).writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
