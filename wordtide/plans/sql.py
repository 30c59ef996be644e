"""Pieces of DuckDB SQL that the statements beside the queries share."""


def split_words_sql(text: str) -> str:
    """The list of the words of a text."""
    return f"""CASE WHEN {text} <> '' AND rtrim({text}, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim({text}, ' '), ' ') END"""


def explode_words_sql(rows: str, text: str = "payload") -> str:
    """The rows once per word of their text, with that ``word``."""
    return f"(SELECT *, unnest({split_words_sql(text)}) AS word FROM {rows})"


def utc_sql(instant: str) -> str:
    """An instant as a plain timestamp in UTC."""
    return f"make_timestamp(epoch_us({instant}))"


def time_bucket_sql(instant: str, seconds: int | str) -> str:
    """The start of the UTC bucket of that length that holds the instant."""
    width = f"({seconds} * 1000000::BIGINT)"
    return f"make_timestamp(epoch_us({instant}) - (epoch_us({instant}) % {width} + {width}) % {width})"


def word_totals_sql(rows: str, keys: str = "word") -> str:
    """The ``total`` occurrences of the payloads' words, grouped by the keys."""
    return (
        f"SELECT {keys}, count(*) AS total FROM {explode_words_sql(rows)} GROUP BY ALL"
    )


def split_setting_sql(setting: str) -> str:
    """The sorted list of the distinct pieces of a setting."""
    piece = r"(?:[^\x09-\x0d\x1c-\x1f\pZ]|[\x{a0}\x{2007}\x{202f}])+"
    return f"list_sort(list_distinct(regexp_extract_all(coalesce({setting}, ''), '{piece}')))"


ARRIVAL_MINUTE_SQL = time_bucket_sql("arrived_at", 60)
ARRIVAL_HOUR_SQL = time_bucket_sql("arrived_at", 3600)

EXPLODED_WORDS_SQL = explode_words_sql("topic_messages")
DISTINCT_MESSAGES_SQL = "(SELECT DISTINCT * FROM topic_messages)"

LEDGER_POSITIONS_SQL = "(SELECT topic, partition_id, max(until_offset) AS next_offset FROM offset_ledger GROUP BY ALL)"

UNREAD_ROWS_SQL = f"""(
    SELECT m.* FROM topic_messages m LEFT JOIN {LEDGER_POSITIONS_SQL} p USING (topic, partition_id)
    WHERE next_offset IS NULL OR msg_offset >= next_offset)"""

REPLAYED_MESSAGES_SQL = """(
    SELECT DISTINCT batch_id, topic, partition_id, msg_offset, payload
    FROM offset_ledger JOIN topic_messages USING (topic, partition_id)
    WHERE from_offset <= msg_offset AND msg_offset < until_offset)"""

STORE_ENTRIES_SQL = r"""(
    WITH topics AS (
        SELECT DISTINCT regexp_replace(store_key, '\.(partition|offset)$', '') AS topic
        FROM position_store WHERE regexp_matches(store_key, '\.(partition|offset)$')),
    judged AS (
        SELECT topic, try_cast(p.store_value AS INTEGER) AS partition_id,
               try_cast(o.store_value AS BIGINT) AS saved_offset,
               CASE WHEN p.store_value IS NULL OR o.store_value IS NULL THEN 'missing'
                    WHEN regexp_full_match(p.store_value, '[+-]?[0-9]+') AND partition_id IS NOT NULL
                     AND regexp_full_match(o.store_value, '[+-]?[0-9]+') AND saved_offset IS NOT NULL THEN 'ok'
                    ELSE 'not_a_number' END AS status
        FROM topics
        LEFT JOIN position_store p ON p.store_key = topic || '.partition'
        LEFT JOIN position_store o ON o.store_key = topic || '.offset')
    SELECT topic, status, if(status = 'ok', partition_id, NULL)::BIGINT AS partition_id,
           if(status = 'ok', saved_offset, NULL) AS saved_offset
    FROM judged)"""
