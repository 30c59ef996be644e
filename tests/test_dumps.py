"""Tests for dump file ingestion: line validation and idempotent loading of files and messages."""

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import get_parquet_mtimes, make_df
from tests.compare import assert_rows_equal
from tests.streams import make_crashing_job_type
from wordtide.schemas import DUMP_LINES_SCHEMA
from wordtide.sources.dumps import get_valid_messages, parse_lines
from wordtide.sources.replay import build_file_name_lookup, land_lines
from wordtide.streaming.dumps import DumpIngest, DumpWordCount


def line(**fields) -> str:
    return json.dumps({"topic": "t", "partition_id": 0, "msg_offset": 1, **fields})


def spelled(offset: str) -> str:
    return line().replace("1", offset)


def make_dump_lines_df(spark, raw_lines):
    return make_df(
        spark,
        [(index, f"file{index}", text) for index, text in enumerate(raw_lines)],
        DUMP_LINES_SCHEMA,
    )


# Synthetic test data: deliberately corrupted lines, keyed by rejection reason (None for valid lines).
LINES_BY_REASON = {
    None: [
        *(line(), f" \t{line()} ", line(ts=None, key=None, extra={"topic": 1})),
        *map(spelled, ("-0", str(2**63 - 1))),
    ],
    "not_object": [
        *(
            "",
            " ",
            "{",
            "null",
            "7",
            '"{}"',
            f"[{line()}]",
            "{'topic': 't'}",
            "{topic: 1}",
            f"\ufeff{line()}",
        ),
        *(
            line() + suffix
            for suffix in (" x", "{}", ",{}", ",1", "]", ",1]", "}", " // note")
        ),
        *map(spelled, ("01", "+1", "1.", "NaN", "1,")),
        line(value="a\tb").replace("\\t", "\t"),
    ],
    "bad_topic": [
        "{}",
        line(topic=""),
        line(topic=None),
        line(topic=5, ts=5),
        line().replace("topic", "Topic"),
    ],
    "bad_position": [
        line(partition_id=None, ts=5),
        *map(spelled, ("-1", '"1"', "1.0", "1e0", "true", str(2**63))),
    ],
    "bad_ts": [
        *(
            line(ts=value, key=1)
            for value in (1709488805, "", "soon", ["2024-03-03T18:00:05.120Z"])
        ),
        *(
            line(ts=f"{day}T00:00:00.000Z")
            for day in ("2023-02-29", "2024-13-01", "0000-01-01", "2024-3-3")
        ),
        *(
            line(ts=f"2024-03-03T{time}")
            for time in ("24:00:00.000Z", "23:59:60.000Z", "18:00:05Z", "18:00:05.120")
        ),
        line(ts="2024-03-03T18:00:05.120Z\n"),
    ],
    "bad_text": [
        line(key=0),
        line(value={"text": "a"}),
        line(value=["a"]),
        line(value=False),
    ],
}


@pytest.mark.parametrize("reason", LINES_BY_REASON)
def test_each_line_gets_first_matching_rejection_reason(spark, reason):
    parsed = parse_lines(make_dump_lines_df(spark, LINES_BY_REASON[reason])).select(
        "raw_line", "reason"
    )
    assert_rows_equal(parsed, [(text, reason) for text in LINES_BY_REASON[reason]])


def test_fields_are_unescaped_and_otherwise_unchanged(strained_spark):
    raw_lines = [
        line(ts="2024-02-29T23:59:59.999Z", key="", value=' é\n"😀\x00 '),
        line(value="null"),
    ]
    assert_rows_equal(
        get_valid_messages(parse_lines(make_dump_lines_df(strained_spark, raw_lines))),
        [
            ("t", 0, 1, datetime(2024, 2, 29, 23, 59, 59, 999000), "", ' é\n"😀\x00 '),
            ("t", 0, 1, None, None, "null"),
        ],
    )


def test_ingest_deduplicates_messages_and_quarantines_each_invalid_line_once(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "first.jsonl").write_text(f"{line()}\r\n{line(key=None)}\ncut off\n")
    DumpIngest(spark, str(tmp_path / "job")).load(str(landing_dir))
    (landing_dir / "second.jsonl").write_text(f"{line()}\n{line(value='')}")
    job = DumpIngest(spark, str(tmp_path / "job")).load(str(landing_dir))
    assert_rows_equal(
        job.messages.read().select("batch_id", "payload"), [(0, None), (1, "")]
    )
    assert_rows_equal(
        job.quarantine.read().select("raw_line", "reason"), [("cut off", "not_object")]
    )
    assert job.quarantine.read().first().file_name.endswith("/first.jsonl")


def test_incremental_count_reads_each_file_once_and_writes_nothing_without_new_files(
    spark, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    job_dir = str(tmp_path / "job")
    raw_lines = [f"\ufeff{line(value='marked')}", *[line(value="a")] * 12]
    file_batches = land_lines(make_dump_lines_df(spark, raw_lines), landing_dir)
    batch_ids = [
        DumpWordCount(spark, job_dir).load(landing_dir).counts.last_batch_id()
        for _ in file_batches
    ]
    mtimes_before = get_parquet_mtimes(job_dir)
    job = DumpWordCount(spark, job_dir).load(landing_dir)
    assert batch_ids == [0, 1, 2]
    assert get_parquet_mtimes(job_dir) == mtimes_before
    assert_rows_equal(job.counts.totals(), [("t", "a", 12)])
    assert_rows_equal(job.quarantine.read().select("reason"), [("not_object",)])


def test_quarantine_preserves_raw_line_and_original_file_name(spark, tmp_path):
    # Synthetic test data: deliberately corrupted lines.
    rows = [
        (1, "día 1/a.jsonl", "\ufeffopens"),
        (2, "día 1/a.jsonl", "\ufefffollows"),
        (3, "", " cut "),
    ]
    lines = make_df(spark, rows, DUMP_LINES_SCHEMA)
    landing_dir = str(tmp_path / "landing")
    list(land_lines(lines, landing_dir))
    job = DumpWordCount(
        spark, str(tmp_path / "job"), build_file_name_lookup(lines)
    ).load(landing_dir)
    assert_rows_equal(
        job.quarantine.read().select("file_name", "raw_line"), [row[1:] for row in rows]
    )


@pytest.mark.parametrize(
    ("job_type", "table"), [(DumpIngest, "messages"), (DumpWordCount, "counts")]
)
def test_load_is_idempotent_after_crash_before_commit(spark, tmp_path, job_type, table):
    landing_dir = tmp_path / "landing"
    job_dir = str(tmp_path / "job")
    landing_dir.mkdir()
    (landing_dir / "first.jsonl").write_text(line(value="a"))
    job_type(spark, job_dir).load(str(landing_dir))
    (landing_dir / "second.jsonl").write_text(f"{line(value='b')}\ncut off")
    with pytest.raises(StreamingQueryException, match="power cut"):
        make_crashing_job_type(job_type, batch_id=1)(spark, job_dir).load(
            str(landing_dir)
        )
    job = job_type(spark, job_dir).load(str(landing_dir))
    assert_rows_equal(getattr(job, table).read().select("batch_id"), [(0,), (1,)])
    assert_rows_equal(
        job.quarantine.read().select("batch_id", "raw_line"), [(1, "cut off")]
    )
