"""Message ingestion: decode broker records and load dump files."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.plans.sql import word_totals_sql
from wordtide.sinks.versioned import publish
from wordtide.sources.dumps import parse_lines, get_rejected_lines
from wordtide.sources.replay import build_file_name_lookup, land_lines
from wordtide.sources.tables import read_repartitioned, read_table
from wordtide.sources.wire import decode_records
from wordtide.streaming.dumps import DumpIngest, DumpWordCount
from wordtide.workspace import make_work_dir_path

VALIDATED_LINES_SQL = r"""(
    SELECT *, CASE
        WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN (json_type(doc, 'topic') = 'VARCHAR' AND (doc->>'topic') <> '') IS NOT TRUE THEN 'bad_topic'
        WHEN (json_type(doc, 'partition_id') LIKE '%BIGINT' AND try_cast(doc->>'partition_id' AS BIGINT) >= 0
              AND json_type(doc, 'msg_offset') LIKE '%BIGINT' AND try_cast(doc->>'msg_offset' AS BIGINT) >= 0)
             IS NOT TRUE THEN 'bad_position'
        WHEN json_type(doc, 'ts') <> 'NULL'
             AND (regexp_full_match(doc->>'ts', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
                  AND year(try_cast(doc->>'ts' AS TIMESTAMP)) > 0) IS NOT TRUE THEN 'bad_ts'
        WHEN json_type(doc, 'key') NOT IN ('NULL', 'VARCHAR')
             OR json_type(doc, 'value') NOT IN ('NULL', 'VARCHAR') THEN 'bad_text'
        END AS reason
    FROM (SELECT *, try_cast(raw_line AS JSON) AS doc FROM dump_lines))"""

VALID_MESSAGES_SQL = f"""(
    SELECT doc->>'topic' AS topic, try_cast(doc->>'partition_id' AS BIGINT) AS partition_id,
           try_cast(doc->>'msg_offset' AS BIGINT) AS msg_offset, try_cast(doc->>'ts' AS TIMESTAMP) AS ts,
           doc->>'key' AS msg_key, doc->>'value' AS payload
    FROM {VALIDATED_LINES_SQL} WHERE reason IS NULL)"""


def wire_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and decode broker records, flagging those with invalid text encoding."""
    return decode_records(read_table(spark, data_dir, "wire_records").distinct())


DUMP_REJECTS_SQL = f"SELECT line_id, file_name, reason FROM {VALIDATED_LINES_SQL} WHERE reason IS NOT NULL"


def dump_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines that fail schema validation to a quarantine table and list them with the rejection reason."""
    rejected = get_rejected_lines(
        parse_lines(read_repartitioned(spark, data_dir, "dump_lines"))
    )
    return publish(rejected, make_work_dir_path(spark, "quarantine")).select(
        "line_id", "file_name", "reason"
    )


DUMP_MESSAGES_SQL = f"SELECT DISTINCT * FROM {VALID_MESSAGES_SQL}"


def dump_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump files into a deduplicated message table."""
    lines = read_table(spark, data_dir, "dump_lines")
    landing_dir = make_work_dir_path(spark, "landing")
    job = DumpIngest(
        spark, make_work_dir_path(spark, "dump_ingest"), build_file_name_lookup(lines)
    )
    for _ in land_lines(lines, landing_dir, n_waves=1):
        job.load(landing_dir)
    return job.messages.read().drop("slice", "batch_id")


DUMP_WORD_TOTALS_SQL = word_totals_sql(VALID_MESSAGES_SQL, "topic, word")


def dump_folder_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the dump files in batches, run the scheduled word count after each, and return the totals."""
    lines = read_table(spark, data_dir, "dump_lines")
    landing_dir = make_work_dir_path(spark, "landing")
    job = DumpWordCount(
        spark,
        make_work_dir_path(spark, "dump_word_count"),
        build_file_name_lookup(lines),
    )
    for _ in land_lines(lines, landing_dir):
        job.load(landing_dir)
    return job.counts.totals()
