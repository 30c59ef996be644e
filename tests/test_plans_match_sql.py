"""Tests that queries return the same columns and rows as their reference SQL on typical, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_matches_sql, assert_scalable_plan
from wordtide.operators.lookup import BROADCAST_LIMIT_SETTING
from wordtide.plans import (
    audits,
    counts,
    ingest,
    jobs,
    monitoring,
    offsets,
    restarts,
    streams,
    upkeep,
    vocabulary,
)

SQL_BY_QUERY = {
    audits.range_replay: audits.RANGE_REPLAY_SQL,
    audits.ledger_gaps_overlaps: audits.LEDGER_GAPS_OVERLAPS_SQL,
    audits.stored_counts_reconcile: audits.STORED_COUNTS_RECONCILE_SQL,
    audits.word_count_corrections: audits.WORD_COUNT_CORRECTIONS_SQL,
    audits.delivery_audit: audits.DELIVERY_AUDIT_SQL,
    audits.duplicate_batches: audits.DUPLICATE_BATCHES_SQL,
    audits.replay_batch_groups: audits.REPLAY_BATCH_GROUPS_SQL,
    counts.corpus_word_count: counts.CORPUS_WORD_COUNT_SQL,
    counts.message_words: counts.MESSAGE_WORDS_SQL,
    counts.minute_word_counts: counts.MINUTE_WORD_COUNTS_SQL,
    counts.multi_source_word_counts: counts.MULTI_SOURCE_WORD_COUNTS_SQL,
    counts.stored_word_totals: counts.STORED_WORD_TOTALS_SQL,
    counts.top_words: counts.TOP_WORDS_SQL,
    counts.minute_top_words: counts.MINUTE_TOP_WORDS_SQL,
    counts.word_count_rollup: counts.WORD_COUNT_ROLLUP_SQL,
    counts.word_running_totals: counts.WORD_RUNNING_TOTALS_SQL,
    ingest.dump_file_ingest: ingest.DUMP_MESSAGES_SQL,
    ingest.dump_folder_word_count: ingest.DUMP_WORD_TOTALS_SQL,
    ingest.dump_rejects: ingest.DUMP_REJECTS_SQL,
    jobs.stream_word_count_job: jobs.LOG_WORD_TOTALS_SQL,
    jobs.live_broker_word_count: jobs.LIVE_WORD_TOTALS_SQL,
    jobs.configured_word_count_jobs: jobs.JOB_WORD_TOTALS_SQL,
    jobs.stream_first_start: jobs.FIRST_START_TOTALS_SQL,
    jobs.stream_resume_from_store: jobs.STORE_RESUME_TOTALS_SQL,
    jobs.stream_resume_from_ledger: jobs.LEDGER_RESUME_TOTALS_SQL,
    jobs.stream_restart_after_crash: jobs.LOG_WORD_TOTALS_SQL,
    jobs.stream_position_commits: jobs.READ_POSITIONS_SQL,
    monitoring.minute_batch_metrics: monitoring.MINUTE_BATCH_METRICS_SQL,
    monitoring.wordless_minutes: monitoring.WORDLESS_MINUTES_SQL,
    monitoring.job_settings_check: monitoring.JOB_SETTINGS_CHECK_SQL,
    monitoring.consumer_lag: monitoring.CONSUMER_LAG_SQL,
    monitoring.consumer_lag_history: monitoring.CONSUMER_LAG_HISTORY_SQL,
    monitoring.ledger_batch_summary: monitoring.LEDGER_BATCH_SUMMARY_SQL,
    monitoring.partition_skew: monitoring.PARTITION_SKEW_SQL,
    monitoring.batch_interval_sizing: monitoring.BATCH_INTERVAL_SIZING_SQL,
    monitoring.retention_headroom: monitoring.RETENTION_HEADROOM_SQL,
    monitoring.processing_latency: monitoring.PROCESSING_LATENCY_SQL,
    monitoring.lateness_tolerance_sizing: monitoring.LATENESS_TOLERANCE_SIZING_SQL,
    monitoring.sender_copies: monitoring.SENDER_COPIES_SQL,
    monitoring.key_routing_audit: monitoring.KEY_ROUTING_AUDIT_SQL,
    offsets.minute_offset_ranges: offsets.MINUTE_OFFSET_RANGES_SQL,
    offsets.store_positions: offsets.STORE_POSITIONS_SQL,
    offsets.ledger_next_offsets: offsets.LEDGER_NEXT_OFFSETS_SQL,
    offsets.resume_offsets_json: offsets.RESUME_OFFSETS_JSON_SQL,
    offsets.unread_messages: offsets.UNREAD_MESSAGES_SQL,
    offsets.store_to_ledger_merge: offsets.MERGED_POSITIONS_SQL,
    offsets.rewind_offsets: offsets.REWIND_OFFSETS_SQL,
    offsets.catch_up_plan: offsets.CATCH_UP_PLAN_SQL,
    offsets.log_offset_holes: offsets.LOG_OFFSET_HOLES_SQL,
    restarts.stream_checkpoint_loss_recovery: restarts.CHECKPOINT_LOSS_PROGRESS_SQL,
    restarts.stream_outage_catch_up: restarts.OUTAGE_PROGRESS_SQL,
    restarts.stream_subscription_change: restarts.SUBSCRIPTION_CHANGE_TOTALS_SQL,
    restarts.stream_table_upkeep: restarts.UPKEEP_TOTALS_SQL,
    streams.stream_totals_upsert: streams.WORD_LIFETIMES_SQL,
    streams.stream_event_minute_counts: streams.EVENT_MINUTE_COUNTS_SQL,
    streams.stream_sliding_counts: streams.SLIDING_COUNTS_SQL,
    streams.stream_dedup_counts: streams.DEDUPLICATED_TOTALS_SQL,
    streams.stream_topic_leaderboard: streams.TOPIC_LEADERBOARD_SQL,
    streams.stream_new_words: streams.NEW_WORDS_SQL,
    streams.stream_word_spike_alerts: streams.SPIKE_ALERTS_SQL,
    streams.stream_key_sessions: streams.KEY_SESSIONS_SQL,
    streams.stream_latest_per_key_counts: streams.LATEST_PER_KEY_TOTALS_SQL,
    streams.stream_message_archive: streams.ARCHIVE_INVENTORY_SQL,
    upkeep.batch_rewrite: upkeep.BATCH_REWRITE_SQL,
    upkeep.missing_batch_backfill: upkeep.MISSING_BATCH_BACKFILL_SQL,
    upkeep.archive_backfill: upkeep.ARCHIVE_BACKFILL_SQL,
    upkeep.archive_pruning: upkeep.PRUNED_ARCHIVE_SQL,
    upkeep.counts_file_export: upkeep.DAILY_TOTALS_SQL,
    upkeep.ledger_compaction: upkeep.LEDGER_COMPACTION_SQL,
    upkeep.stored_counts_compaction: upkeep.STORED_COUNTS_COMPACTION_SQL,
    vocabulary.trending_words: vocabulary.TRENDING_WORDS_SQL,
    vocabulary.vocabulary_growth: vocabulary.VOCABULARY_GROWTH_SQL,
    vocabulary.topic_keywords: vocabulary.TOPIC_KEYWORDS_SQL,
    vocabulary.word_pair_counts: vocabulary.WORD_PAIR_COUNTS_SQL,
}

# Fixture names for each scenario's Spark session and data directory.
SCENARIOS = {
    "typical": ("spark", "small_dir"),
    "awkward": ("strained_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def _assert_query_matches_sql(query, spark, data_dir):
    result = query(spark, data_dir)
    assert_scalable_plan(result)
    return assert_matches_sql(result, SQL_BY_QUERY[query], data_dir)


@pytest.fixture(scope="module")
def watched_writes():
    """Assert that intermediate writes also have scalable plans on the large-data code paths (broadcast limit 0)."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        if df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None) == "0":
            assert_scalable_plan(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@pytest.fixture(scope="module")
def checks(request, watched_writes):
    """Yield a future per selected case. Cases run concurrently because query planning dominates on small data."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["query"], case["scenario"]): pool.submit(
            _assert_query_matches_sql,
            case["query"],
            *map(request.getfixturevalue, SCENARIOS[case["scenario"]])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("scenario", SCENARIOS)
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(checks, query, scenario):
    n_rows = checks[query, scenario].result()
    assert (
        n_rows > 0 or scenario != "awkward"
    ), "the awkward tables must give every query something to find"
