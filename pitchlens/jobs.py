"""Runnable jobs: each reads the tables in a folder and returns its result.

Every job takes ``(spark, folder)``, where ``folder`` holds the landed
tables as ``<table>.parquet`` (pitches, roster, pitch_codes, pitch_extracts,
detail_archive), and returns a DataFrame. Jobs that write outputs write
them under the session's shared checkpoint folder and return what they
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens import schema as S
from pitchlens.operators.sequence import with_keys
from pitchlens.plans import (
    audits, deliveries, estimates, first_pitch, learning, mixes, pregame, reconciliation, refresh, releases, spellings,
    steps, tendencies,
)
from pitchlens.session import fresh_folder
from pitchlens.sources import extracts, sinks
from pitchlens.sources import tables as tb
from pitchlens.streaming import extracts as stream_extracts
from pitchlens.streaming import summary as stream_summary
from pitchlens.streaming import upsert


def _report_tables(spark: SparkSession, folder: str):
    return tb.read_pitches(spark, folder), tb.read_roster(spark, folder), tb.read_pitch_codes(spark, folder)


def _clean_report_tables(spark: SparkSession, folder: str):
    """The report's tables with one current row per pitch."""
    pitches, roster, codes = _report_tables(spark, folder)
    return upsert.newest_per_key(pitches), roster, codes


# -- the report --------------------------------------------------------------

def season_run(spark: SparkSession, folder: str, output_folder: str | None = None,
               start: dt.date = S.DEFAULT_START, end: dt.date = S.DEFAULT_END) -> DataFrame:
    """Write the report per roster name into a folder; return what became of each name."""
    out = output_folder or fresh_folder(spark, "season-run")
    return refresh.season_report(spark, *_report_tables(spark, folder), out, start, end)


def first_pitch_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The report's detail rows, after writing both outputs per roster name."""
    detail = first_pitch.first_pitch_detail(*_report_tables(spark, folder))
    return refresh.write_report(spark, detail, fresh_folder(spark, "report"))[0]


def first_pitch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The report's summary rows, after writing both outputs per roster name."""
    detail = first_pitch.first_pitch_detail(*_report_tables(spark, folder))
    return refresh.write_report(spark, detail, fresh_folder(spark, "report"))[1]


def detail_projection(spark: SparkSession, folder: str) -> DataFrame:
    return first_pitch.detail_projection(tb.read_pitches(spark, folder), tb.read_pitch_codes(spark, folder))


# -- steps ---------------------------------------------------------------------

def pitch_scan(spark: SparkSession, folder: str) -> DataFrame:
    return steps.scan_rostered(tb.read_pitches(spark, folder), tb.read_roster(spark, folder))


def regular_season_filter(spark: SparkSession, folder: str) -> DataFrame:
    return steps.regular_season_rows(tb.read_pitches(spark, folder))


def labelled_pitch_filter(spark: SparkSession, folder: str) -> DataFrame:
    return steps.labelled_rows(tb.read_pitches(spark, folder))


def roster_join(spark: SparkSession, folder: str) -> DataFrame:
    return steps.roster_rows(tb.read_pitches(spark, folder), tb.read_roster(spark, folder))


def started_games_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    return steps.started_game_rows(tb.read_pitches(spark, folder))


def distinct_starts(spark: SparkSession, folder: str) -> DataFrame:
    return steps.start_list(tb.read_pitches(spark, folder))


def pa_order(spark: SparkSession, folder: str) -> DataFrame:
    return steps.pa_order(tb.read_pitches(spark, folder))


def first_pitch_flag(spark: SparkSession, folder: str) -> DataFrame:
    return steps.first_pitch_flag(tb.read_pitches(spark, folder))


def fresh_count_predicate(spark: SparkSession, folder: str) -> DataFrame:
    return steps.fresh_count_predicate(tb.read_pitches(spark, folder))


def slot_seq(spark: SparkSession, folder: str) -> DataFrame:
    return steps.slot_seq(tb.read_pitches(spark, folder))


def situation_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return steps.situation_buckets(tb.read_pitches(spark, folder))


def drop_unbucketed(spark: SparkSession, folder: str) -> DataFrame:
    return steps.bucketed_first_pitches(tb.read_pitches(spark, folder))


def first_per_group(spark: SparkSession, folder: str) -> DataFrame:
    return steps.first_per_group(tb.read_pitches(spark, folder))


def pitch_mix_count(spark: SparkSession, folder: str) -> DataFrame:
    return steps.pitch_mix_count(first_pitch.first_pitch_detail(*_report_tables(spark, folder)))


def bucket_share(spark: SparkSession, folder: str) -> DataFrame:
    return steps.bucket_share(first_pitch.first_pitch_detail(*_report_tables(spark, folder)))


def ordered_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return steps.ordered_outputs(*_report_tables(spark, folder))


def clean_label(spark: SparkSession, folder: str) -> DataFrame:
    return steps.clean_labels(tb.read_pitches(spark, folder))


def code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return steps.code_lookup(tb.read_pitches(spark, folder), tb.read_pitch_codes(spark, folder))


def resolve_pitch_name(spark: SparkSession, folder: str) -> DataFrame:
    return steps.resolve_pitch_names(tb.read_pitches(spark, folder), tb.read_pitch_codes(spark, folder))


# -- mixes ---------------------------------------------------------------------

def league_first_pitch_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixes.league_first_pitch_mix(tb.read_pitches(spark, folder), tb.read_pitch_codes(spark, folder))


def top_first_pitches(spark: SparkSession, folder: str) -> DataFrame:
    return mixes.top_first_pitches(tb.read_pitches(spark, folder), tb.read_pitch_codes(spark, folder))


def first_pitch_mix_by_stand(spark: SparkSession, folder: str) -> DataFrame:
    return mixes.first_pitch_mix_by_stand(*_report_tables(spark, folder))


def first_pitch_mix_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return mixes.first_pitch_mix_by_season(*_report_tables(spark, folder))


def second_pitch_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixes.second_pitch_mix(*_report_tables(spark, folder))


def first_to_second_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return mixes.first_to_second_transitions(*_report_tables(spark, folder))


def times_through_order_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixes.times_through_order_mix(*_report_tables(spark, folder))


def half_inning_leadoff_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixes.half_inning_leadoff_mix(*_report_tables(spark, folder))


def game_first_pitch(spark: SparkSession, folder: str) -> DataFrame:
    return mixes.game_first_pitch(tb.read_pitches(spark, folder), tb.read_pitch_codes(spark, folder))


def relief_entry_first_pitch_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixes.relief_entry_first_pitch_mix(*_report_tables(spark, folder))


def overall_pitch_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixes.overall_pitch_mix(*_report_tables(spark, folder))


def first_pitch_vs_overall(spark: SparkSession, folder: str) -> DataFrame:
    return mixes.first_pitch_vs_overall(*_report_tables(spark, folder))


# -- audits --------------------------------------------------------------------

def start_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.start_counts(*_report_tables(spark, folder))


def bucket_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return audits.bucket_coverage(*_report_tables(spark, folder))


def incomplete_starts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.incomplete_starts(*_report_tables(spark, folder))


def leadoff_second_pa_cases(spark: SparkSession, folder: str) -> DataFrame:
    return audits.leadoff_second_pa_cases(tb.read_pitches(spark, folder), tb.read_pitch_codes(spark, folder))


def fresh_first_pitch_rate(spark: SparkSession, folder: str) -> DataFrame:
    return audits.fresh_first_pitch_rate(tb.read_pitches(spark, folder), tb.read_roster(spark, folder))


def unlabelled_pitch_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unlabelled_pitch_audit(tb.read_pitches(spark, folder))


def pitch_name_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return audits.pitch_name_catalog(tb.read_pitches(spark, folder), tb.read_pitch_codes(spark, folder))


def dictionary_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return audits.dictionary_gaps(tb.read_pitches(spark, folder), tb.read_pitch_codes(spark, folder))


def orphan_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_outputs(tb.read_detail_archive(spark, folder), tb.read_roster(spark, folder))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return audits.spelling_variants(tb.read_detail_archive(spark, folder), tb.read_roster(spark, folder))


def summary_replay(spark: SparkSession, folder: str) -> DataFrame:
    return audits.summary_replay(tb.read_detail_archive(spark, folder))


def summary_diff(spark: SparkSession, folder: str) -> DataFrame:
    return audits.summary_diff(*_report_tables(spark, folder), tb.read_detail_archive(spark, folder))


def exact_duplicate_pitches(spark: SparkSession, folder: str) -> DataFrame:
    return audits.exact_duplicate_pitches(tb.read_pitches(spark, folder))


def conflicting_pitch_versions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.conflicting_pitch_versions(tb.read_pitches(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_arrivals(tb.read_pitches(spark, folder))


def at_bat_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return audits.at_bat_gaps(tb.read_pitches(spark, folder))


def pitch_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return audits.pitch_number_gaps(tb.read_pitches(spark, folder))


def shared_games(spark: SparkSession, folder: str) -> DataFrame:
    return audits.shared_games(*_report_tables(spark, folder))


def multi_pitcher_half_innings(spark: SparkSession, folder: str) -> DataFrame:
    return audits.multi_pitcher_half_innings(tb.read_pitches(spark, folder))


def pa_pitch_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return audits.pa_pitch_sequences(tb.read_pitches(spark, folder), tb.read_pitch_codes(spark, folder))


# -- outputs and refresh ----------------------------------------------------------

def detail_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "detail-output")
    sinks.write_detail(first_pitch.first_pitch_detail(*_report_tables(spark, folder)), root)
    return sinks.read_detail(spark, root)


def summary_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "summary-output")
    sinks.write_summary(first_pitch.first_pitch_summary(*_report_tables(spark, folder)), root)
    return sinks.read_summary(spark, root)


def partition_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.refresh_archive(spark, tb.read_detail_archive(spark, folder), *_report_tables(spark, folder),
                                   fresh_folder(spark, "outputs"))


def season_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.season_refresh(spark, tb.read_detail_archive(spark, folder), *_report_tables(spark, folder),
                                  fresh_folder(spark, "outputs"))


def incremental_first_pitch_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.incremental_refresh(spark, *_report_tables(spark, folder), fresh_folder(spark, "outputs"))


def published_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary that readers see once the archive and then a season run have been published."""
    root = fresh_folder(spark, "published")
    releases.publish(spark, tb.read_detail_archive(spark, folder).withColumn("at_bat_number", F.lit(None).cast("int")), root)
    releases.publish(spark, first_pitch.first_pitch_detail(*_report_tables(spark, folder)), root)
    return releases.published_summary(spark, root).drop("position")


def delivery_refresh(spark: SparkSession, folder: str, cutoff: dt.datetime = refresh.DEFAULT_CUTOFF) -> DataFrame:
    """Outputs written from the pitches delivered up to a cutoff, then brought up to date from the later ones alone."""
    pitches, roster, codes = _report_tables(spark, folder)
    late = F.col("ingested_at") > F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    store, out = fresh_folder(spark, "plate-appearances"), fresh_folder(spark, "outputs")
    for delivery in (pitches.where(~late), pitches.where(late)):
        deliveries.refresh_with_delivery(spark, store, delivery, roster, codes, out)
    return refresh.read_back_summary(spark, out, roster)


# -- fetched extracts ------------------------------------------------------------

def tolerant_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.tolerant_ingest(tb.read_extracts(spark, folder))


def extract_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable extracts are written aside with their bodies unchanged; returns the listing."""
    root = fresh_folder(spark, "quarantine")
    extracts.quarantine(tb.read_extracts(spark, folder)).write.parquet(root)
    return spark.read.parquet(root).select("fetch_id", "pitcher", "attempt", "reason", "recovered")


def refetch_list(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.refetch_list(tb.read_extracts(spark, folder))


def extract_first_pitch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The report over the rows of the usable extracts, with detail and summary outputs per name."""
    rows = with_keys(extracts.tolerant_ingest(tb.read_extracts(spark, folder)))
    return refresh.season_run(spark, rows, tb.read_roster(spark, folder), tb.read_pitch_codes(spark, folder),
                              fresh_folder(spark, "outputs"))


# -- clean table and streams --------------------------------------------------------

def pitch_upsert(spark: SparkSession, folder: str) -> DataFrame:
    table = fresh_folder(spark, "clean-pitches")
    upsert.merge_pitches(spark, table, tb.read_pitches(spark, folder))
    return upsert.read_clean(spark, table)


def streaming_pitch_upsert(spark: SparkSession, folder: str) -> DataFrame:
    table = fresh_folder(spark, "clean-pitches")
    q = upsert.stream_pitch_upsert(spark, folder, table, fresh_folder(spark, "stream"),
                                   file_glob="pitches.parquet")
    q.awaitTermination()
    return upsert.read_clean(spark, table)


def streaming_first_pitch_summary(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "stream-summary")
    q = stream_summary.stream_first_pitch_summary(
        spark, folder, tb.read_roster(spark, folder), tb.read_pitch_codes(spark, folder),
        root, fresh_folder(spark, "stream"), file_glob="pitches.parquet",
    )
    q.awaitTermination()
    return stream_summary.read_summary_state(spark, stream_summary.SummaryState(root))


def streaming_extract_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "stream-extracts")
    q = stream_extracts.stream_extract_ingest(spark, folder, root, fresh_folder(spark, "stream"),
                                              file_glob="pitch_extracts.parquet")
    q.awaitTermination()
    return stream_extracts.read_ingested(spark, stream_extracts.IngestState(root))


def streaming_extract_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable extracts kept aside while extracts land, and which of them another attempt made good."""
    root = fresh_folder(spark, "stream-extracts")
    q = stream_extracts.stream_extract_ingest(spark, folder, root, fresh_folder(spark, "stream"),
                                              file_glob="pitch_extracts.parquet")
    q.awaitTermination()
    return stream_extracts.read_quarantined(spark, stream_extracts.IngestState(root)).drop("body")


# -- estimates and models ------------------------------------------------------------

def approx_league_pitch_mix(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_league_pitch_mix(tb.read_pitches(spark, folder), tb.read_pitch_codes(spark, folder))


def approx_distinct_batters(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_batters(tb.read_pitches(spark, folder))


def release_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.release_speed_quantiles(tb.read_pitches(spark, folder), tb.read_pitch_codes(spark, folder))


def first_pitch_predictor(spark: SparkSession, folder: str) -> DataFrame:
    return learning.first_pitch_predictor(*_clean_report_tables(spark, folder))


def first_pitch_predictor_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return learning.first_pitch_predictor_accuracy(*_clean_report_tables(spark, folder))


def pitch_type_imputer(spark: SparkSession, folder: str) -> DataFrame:
    return learning.pitch_type_imputer(tb.read_pitches(spark, folder))


def imputer_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return learning.imputer_accuracy(upsert.newest_per_key(tb.read_pitches(spark, folder)))


def pitcher_mix_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return learning.pitcher_mix_clusters(*_report_tables(spark, folder))


def first_pitch_strike_rate(spark: SparkSession, folder: str) -> DataFrame:
    return mixes.first_pitch_strike_rate(*_report_tables(spark, folder))


def predictability_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return mixes.predictability_ranking(*_clean_report_tables(spark, folder))


# -- tendencies and earlier reports ---------------------------------------------------

def merge_name_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier detail outputs with every pitcher's spellings joined, written as one output per name."""
    return spellings.write_merged_spellings(spark, tb.read_detail_archive(spark, folder), tb.read_roster(spark, folder),
                                            fresh_folder(spark, "outputs"))


def extract_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.extract_reconciliation(tb.read_pitches(spark, folder), tb.read_extracts(spark, folder))


def pregame_reports(spark: SparkSession, folder: str) -> DataFrame:
    return pregame.pregame_reports(*_report_tables(spark, folder))


def pitch_mix_phases(spark: SparkSession, folder: str) -> DataFrame:
    return tendencies.pitch_mix_phases(*_report_tables(spark, folder))


def pooled_first_pitch_shares(spark: SparkSession, folder: str) -> DataFrame:
    return tendencies.pooled_first_pitch_shares(*_report_tables(spark, folder))


def frequent_pitch_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return tendencies.frequent_pitch_patterns(*_report_tables(spark, folder))
