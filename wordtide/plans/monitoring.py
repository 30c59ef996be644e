"""Monitor deployments, traffic and consumer lag."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.deployments import check_deployments
from wordtide.operators.lag import (
    compute_current_lag,
    compute_lag_history,
    estimate_retention_headroom,
    compute_processing_latency,
)
from wordtide.operators.ledger import summarize_batches
from wordtide.operators.senders import count_duplicates, find_multi_partition_keys
from wordtide.operators.traffic import (
    compute_interval_costs,
    compute_minute_metrics,
    compute_partition_load,
    evaluate_lateness_tolerances,
    find_periods_without_words,
)
from wordtide.plans.sql import (
    ARRIVAL_HOUR_SQL,
    ARRIVAL_MINUTE_SQL,
    DISTINCT_MESSAGES_SQL,
    LEDGER_POSITIONS_SQL,
    EXPLODED_WORDS_SQL,
    time_bucket_sql,
    split_setting_sql,
    utc_sql,
    split_words_sql,
)
from wordtide.sources.tables import read_table

JOB_SETTINGS_CHECK_SQL = f"""
    SELECT job_name,
           CASE WHEN len({split_setting_sql("brokers")}) = 0 THEN 'no_brokers' WHEN len(names) = 0 THEN 'no_topics'
                WHEN len({split_setting_sql("db_name")}) = 0 THEN 'no_database' ELSE 'ok' END AS status,
           coalesce(array_to_string(names, ' '), '') AS topic_list,
           len(names) - (SELECT count(DISTINCT topic) FROM broker_offsets WHERE list_contains(names, topic))
               AS n_unknown,
           (SELECT count(*) FROM (SELECT DISTINCT topic, partition_id FROM broker_offsets)
            WHERE list_contains(names, topic)) AS n_partitions
    FROM (SELECT *, {split_setting_sql("topics")} AS names FROM job_settings)"""


def job_settings_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate deployments before startup, reporting blank settings, parsed topics and topics unknown to the broker."""
    settings = read_table(spark, data_dir, "job_settings")
    return check_deployments(settings, read_table(spark, data_dir, "broker_offsets"))


MINUTE_BATCH_METRICS_SQL = f"""
    SELECT minute_ts, n_messages, n_payloads, coalesce(n, 0) AS n_words, coalesce(d, 0) AS n_distinct_words,
           n_partitions
    FROM (SELECT {ARRIVAL_MINUTE_SQL} AS minute_ts, count(*) AS n_messages, count(payload) AS n_payloads,
                 count(DISTINCT (topic, partition_id))::INTEGER AS n_partitions
          FROM topic_messages GROUP BY 1)
    LEFT JOIN (SELECT {ARRIVAL_MINUTE_SQL} AS minute_ts, count(*) AS n, count(DISTINCT word) AS d
               FROM {EXPLODED_WORDS_SQL} GROUP BY 1) USING (minute_ts)"""


def minute_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages, payloads, words, distinct words and partitions in each 60-second batch."""
    return compute_minute_metrics(read_table(spark, data_dir, "topic_messages"))


WORDLESS_MINUTES_SQL = f"""
    WITH busy AS ({MINUTE_BATCH_METRICS_SQL}),
    minutes AS (
        SELECT unnest(generate_series(min(minute_ts), max(minute_ts), INTERVAL 1 MINUTE)) AS minute_ts FROM busy),
    wordless AS (
        SELECT minute_ts, n_messages, minute_ts - to_minutes(row_number() OVER (ORDER BY minute_ts)) AS run
        FROM minutes LEFT JOIN busy USING (minute_ts) WHERE coalesce(n_words, 0) = 0)
    SELECT min(minute_ts) AS from_ts, max(minute_ts) + INTERVAL 1 MINUTE AS until_ts, count(*) AS n_minutes,
           coalesce(sum(n_messages), 0)::BIGINT AS n_messages
    FROM wordless GROUP BY run"""


def wordless_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when 60-second batches write no rows, distinguishing no traffic from blank messages."""
    return find_periods_without_words(read_table(spark, data_dir, "topic_messages"))


PARTITION_SKEW_SQL = f"""
    SELECT topic, partition_id, n_messages, payload_bytes,
           n_messages / avg(n_messages) OVER (PARTITION BY topic) AS load_ratio,
           msg_key AS top_key, coalesce(n, 0) AS top_key_messages
    FROM (SELECT topic, partition_id, count(*) AS n_messages,
                 coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
          FROM {DISTINCT_MESSAGES_SQL} GROUP BY ALL)
    LEFT JOIN (SELECT topic, partition_id, msg_key, count(*) AS n FROM {DISTINCT_MESSAGES_SQL}
               WHERE msg_key IS NOT NULL GROUP BY 1, 2, 3
               QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY n DESC, msg_key) = 1)
         USING (topic, partition_id)"""


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's load relative to the topic mean, along with its most frequent key."""
    return compute_partition_load(read_table(spark, data_dir, "topic_messages"))


BATCH_INTERVAL_SIZING_SQL = f"""
    WITH batches AS (
        SELECT interval_seconds, count(DISTINCT word) AS n
        FROM (SELECT *, unnest([10, 60, 300, 3600]) AS interval_seconds FROM {EXPLODED_WORDS_SQL})
        GROUP BY interval_seconds, {time_bucket_sql("arrived_at", "interval_seconds")})
    SELECT interval_seconds, count(n) AS n_batches, coalesce(sum(n), 0)::BIGINT AS n_rows,
           coalesce(sum(if(n > 10, 10, n)), 0)::BIGINT AS n_files, coalesce(max(n), 0) AS max_rows
    FROM (SELECT unnest([10, 60, 300, 3600]) AS interval_seconds) LEFT JOIN batches USING (interval_seconds)
    GROUP BY interval_seconds"""


def batch_interval_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many rows and small files each candidate batch interval would write for this traffic."""
    return compute_interval_costs(read_table(spark, data_dir, "topic_messages"))


LEDGER_BATCH_SUMMARY_SQL = f"""
    SELECT batch_id, min(cut) AS batch_ts, count(*) AS n_partitions, sum(greatest(n, 0))::BIGINT AS n_offsets,
           (epoch_us(max(saved)) - epoch_us(min(cut))) / 1e6 AS took_seconds, took_seconds > 60 AS overran
    FROM (SELECT batch_id, min({utc_sql("batch_ts")}) AS cut, max(committed_at) AS saved,
                 max(until_offset) - min(from_offset) AS n
          FROM offset_ledger GROUP BY batch_id, topic, partition_id)
    GROUP BY batch_id"""


def ledger_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each batch's input size and whether it finished within the 60-second interval."""
    return summarize_batches(read_table(spark, data_dir, "offset_ledger"))


CONSUMER_LAG_SQL = f"""
    SELECT topic, partition_id, {utc_sql("polled_at")} AS polled_at, next_offset,
           CASE WHEN next_offset IS NULL THEN 'unread' WHEN next_offset > latest_offset THEN 'ahead'
                WHEN next_offset < earliest_offset THEN 'expired' ELSE 'ok' END AS status,
           greatest(latest_offset - greatest(earliest_offset, coalesce(next_offset, earliest_offset)), 0) AS backlog,
           greatest(coalesce(earliest_offset - next_offset, 0), 0) AS n_expired
    FROM (SELECT * FROM broker_offsets WHERE earliest_offset IS NOT NULL AND latest_offset IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY polled_at DESC) = 1)
    LEFT JOIN {LEDGER_POSITIONS_SQL} USING (topic, partition_id)"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's consumer lag and whether its committed offset is still in range."""
    return compute_current_lag(
        read_table(spark, data_dir, "broker_offsets"),
        read_table(spark, data_dir, "offset_ledger"),
    )


CONSUMER_LAG_HISTORY_SQL = f"""
    SELECT p.topic, p.partition_id, {utc_sql("polled_at")} AS polled_at, latest_offset,
           max(until_offset) AS next_offset, latest_offset - max(until_offset) AS backlog
    FROM broker_offsets p
    LEFT JOIN offset_ledger l
           ON l.topic = p.topic AND l.partition_id = p.partition_id AND coalesce(committed_at, batch_ts) <= polled_at
    WHERE latest_offset IS NOT NULL GROUP BY 1, 2, 3, 4"""


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partition's consumer lag at every broker poll, using the offset committed as of that poll."""
    return compute_lag_history(
        read_table(spark, data_dir, "broker_offsets"),
        read_table(spark, data_dir, "offset_ledger"),
    )


RETENTION_HEADROOM_SQL = f"""
    SELECT topic, partition_id,
           CASE WHEN earliest_offset IS NULL THEN 'unknown' WHEN next_offset IS NULL THEN 'unread'
                WHEN next_offset > latest_offset THEN 'ahead' WHEN next_offset < earliest_offset THEN 'expired'
                ELSE 'ok' END AS status,
           if(status IN ('unread', 'ahead'), 0, next_offset - earliest_offset) AS headroom,
           greatest(newest - oldest, 0) / nullif(hours, 0) AS expiry_per_hour,
           if(headroom < 0, 0, headroom / nullif(expiry_per_hour, 0)) AS hours_left
    FROM (SELECT DISTINCT topic, partition_id FROM broker_offsets)
    LEFT JOIN (SELECT topic, partition_id, first(earliest_offset ORDER BY polled_at) AS oldest,
                      last(earliest_offset ORDER BY polled_at) AS newest,
                      (epoch_us(max(polled_at)) - epoch_us(min(polled_at))) / 3.6e9 AS hours
               FROM broker_offsets WHERE earliest_offset IS NOT NULL GROUP BY ALL) USING (topic, partition_id)
    LEFT JOIN (SELECT * FROM broker_offsets WHERE earliest_offset IS NOT NULL AND latest_offset IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY polled_at DESC) = 1)
        USING (topic, partition_id)
    LEFT JOIN {LEDGER_POSITIONS_SQL} USING (topic, partition_id)"""


def retention_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per partition, how many hours the job can be down before broker retention deletes unread messages."""
    broker_offsets = read_table(spark, data_dir, "broker_offsets")
    return estimate_retention_headroom(
        broker_offsets, read_table(spark, data_dir, "offset_ledger")
    )


PROCESSING_LATENCY_SQL = f"""
    SELECT topic, {ARRIVAL_HOUR_SQL} AS hour_ts, count(*) AS n_messages, avg(seconds) AS mean_seconds,
           max(seconds) AS max_seconds
    FROM (SELECT topic, arrived_at,
                 (min(epoch_us(coalesce(committed_at, batch_ts))) - epoch_us(arrived_at)) / 1e6 AS seconds
          FROM topic_messages JOIN offset_ledger USING (topic, partition_id)
          WHERE from_offset <= msg_offset AND msg_offset < until_offset
          GROUP BY topic, partition_id, msg_offset, arrived_at)
    GROUP BY 1, 2"""


def processing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from a message's arrival until it is first processed, by topic and hour."""
    messages = read_table(spark, data_dir, "topic_messages")
    return compute_processing_latency(
        messages, read_table(spark, data_dir, "offset_ledger")
    )


LATENESS_TOLERANCE_SIZING_SQL = f"""
    SELECT topic, tolerance_seconds, count(*) FILTER (delay > allowed) AS n_late,
           count(*) FILTER (-delay > allowed) AS n_early,
           coalesce(sum(n) FILTER (abs(delay) > allowed), 0) / nullif(sum(n), 0) AS word_share
    FROM (SELECT *, tolerance_seconds * 1000000::BIGINT AS allowed
          FROM (SELECT topic, epoch_us(arrived_at) - epoch_us(ts) AS delay, len({split_words_sql("payload")}) AS n,
                       unnest([10, 60, 600, 3600, 86400]) AS tolerance_seconds
                FROM topic_messages WHERE ts IS NOT NULL))
    GROUP BY 1, 2"""


def lateness_tolerance_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many messages and words each candidate event-time tolerance would exclude as late or early."""
    return evaluate_lateness_tolerances(read_table(spark, data_dir, "topic_messages"))


SENDER_COPIES_SQL = """
    SELECT topic, msg_key, count(*) AS n_rows, count(*) - count(DISTINCT (partition_id, msg_offset)) AS n_redelivered,
           count(DISTINCT (partition_id, msg_offset)) FILTER (ts IS NOT NULL)
               - count(DISTINCT (partition_id, ts, payload)) FILTER (ts IS NOT NULL) AS n_retried
    FROM topic_messages GROUP BY topic, msg_key HAVING n_redelivered + n_retried > 0"""


def sender_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate messages by topic and key, separating broker redeliveries from producer retries."""
    return count_duplicates(read_table(spark, data_dir, "topic_messages"))


KEY_ROUTING_AUDIT_SQL = """
    SELECT topic, msg_key, count(*) AS n_partitions,
           first(partition_id ORDER BY n DESC, partition_id) AS home_partition, (sum(n) - max(n))::BIGINT AS n_astray
    FROM (SELECT topic, msg_key, partition_id, count(*) AS n FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY ALL)
    GROUP BY topic, msg_key HAVING n_partitions > 1"""


def key_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span multiple partitions of a topic and therefore have no well-defined latest message."""
    return find_multi_partition_keys(read_table(spark, data_dir, "topic_messages"))
