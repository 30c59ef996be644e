"""Small test tables covering the edge cases their schemas allow. All data is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from random import Random

from tests.builders import Message, Range, at, make_ledger_range, message

# Starting offset per (topic, partition): negative, crossing block, segment and chunk boundaries, and near 2^62.
PARTITIONS = {
    ("chat", 0): 0,
    ("chat", 2): (1 << 18) - 90,
    ("chat", 10): (1 << 62) - 40,
    ("Chat", 0): -70,
    ("a.offset", 1 << 40): (1 << 16) - 30,
    ("", -1): 5,
    ('тема/="\\', 3): 1 << 33,
    ("never read", 0): 63,
}
EDGE_CASE_WORDS = [
    "",
    "a",
    "A",
    "b,",
    "null",
    "x\ty",
    "é",
    "e\u0301",
    "ΟΔΟΣ",
    "İ",
    "\uffee",
    "😀",
    "a\u00a0b",
    "\x00",
]
WORDS = ["the"] * 12 + EDGE_CASE_WORDS
BLANK_PAYLOADS = [None, "", " ", "    ", " a", "a  ", "  a  b  ", "a \n"]
KEYS = [None, "", "k", "K", "relay", "relay", "relay"]
ONE_MICROSECOND = timedelta(microseconds=1)
TEN_MINUTES = timedelta(minutes=10)
DELAYS = [
    timedelta(0),
    timedelta(seconds=3),
    TEN_MINUTES,
    -TEN_MINUTES,
    TEN_MINUTES + ONE_MICROSECOND,
    -TEN_MINUTES - ONE_MICROSECOND,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate the rows of every table, keyed by table name."""
    rng = Random(seed)
    messages = _generate_messages(rng)
    ledger = _generate_ledger(rng)
    return {
        "topic_messages": messages,
        "offset_ledger": ledger,
        "stored_counts": _generate_stored_counts(rng, ledger),
        "broker_offsets": _generate_polls(rng),
        "wire_records": _generate_wire_records(rng),
        "dump_lines": _generate_dump_lines(rng),
        "position_store": _generate_offset_store(),
        "job_settings": _generate_job_settings(),
        "documents": [(_generate_payload(rng),) for _ in range(40)],
        "conversations": [(_generate_payload(rng),) for _ in range(20)],
    }


def _generate_payload(rng: Random, partition_word: str = "the") -> str | None:
    if rng.random() < 0.25:
        return rng.choice(BLANK_PAYLOADS)
    return " ".join(
        rng.choices(
            [*WORDS, partition_word, f"id{rng.randrange(300)}"], k=rng.randint(1, 9)
        )
    )


def _generate_messages(rng: Random) -> list[Message]:
    rows = []
    for partition_index, ((topic, partition), offset) in enumerate(PARTITIONS.items()):
        n_messages = 330 if topic == "never read" else 150
        for index in range(n_messages):
            minute = index * 300 // n_messages + rng.choice([0, 0, 0, 0, 1, -70])
            # Leave a gap with no messages in the third hour.
            arrived_at = at(
                minutes=minute + 60 * (minute >= 120),
                seconds=rng.choice([0, 9.999999, 10, 59.999999]),
            )
            ts = rng.choice(
                [
                    None,
                    datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
                    *(arrived_at - d for d in DELAYS),
                ]
            )
            payload = _generate_payload(rng, f"own{partition_index}")
            rows.append(
                message(
                    offset, payload, topic, partition, arrived_at, ts, rng.choice(KEYS)
                )
            )
            if rng.random() < 0.05:
                offset += 1
                rows.append(
                    rows[-1]._replace(msg_offset=offset, arrived_at=at(hours=5))
                )
            offset += rng.choices([1, 2, 64, 1 << 19], [90, 6, 3, index > 100])[0]
    rows += [
        message(0, "   ", "edges", 0, at(days=-2), key="steady"),
        message(1, "flare " * 30, "edges", 0, at(hours=7), key="steady"),
        message(2, None, "edges", 0, at(hours=7, minutes=5), key="steady"),
        message(
            3, " ", "edges", 0, at(hours=7, minutes=10) + ONE_MICROSECOND, key="steady"
        ),
        message(9, None, "no words", 0, at(hours=8)),
    ]
    rows += (
        rng.sample(rows, 60)
        + [message(7, "the flood", "edges", 1, at(hours=1), at(hours=1), "relay")] * 700
    )
    rng.shuffle(rows)
    return rows


def _generate_ledger(rng: Random) -> list[Range]:
    rows = []
    for (topic, partition), start in list(PARTITIONS.items())[:-1]:
        for batch_index in range(18):
            start += rng.choice([0] * 12 + [3, -4, -40])
            until = start + rng.choice([0, 1, 5, 9, 20, 64, -2])
            batch_ts = at(minutes=15 * batch_index)
            commit_deadline = batch_ts + timedelta(seconds=60)
            committed_at = rng.choice(
                [None, commit_deadline, commit_deadline + ONE_MICROSECOND, at(hours=3)]
            )
            rows.append(
                make_ledger_range(
                    1015 + batch_index,
                    start,
                    until,
                    topic,
                    partition,
                    batch_ts,
                    committed_at,
                )
            )
            if rng.random() < 0.1:
                rows.append(
                    rows[-1]._replace(
                        until_offset=until + 2, batch_ts=batch_ts + ONE_MICROSECOND
                    )
                )
            start = until
    chain_ids = rng.sample(range(5000, 5040), 40)
    rows += [
        make_ledger_range(batch_id, i << 17, (i + 1 << 17) + 1, "retired")
        for i, batch_id in enumerate(chain_ids)
    ]
    rows += [make_ledger_range(batch_id, 7, 8, "edges", 1) for batch_id in (-3, 40, 41)]
    rows += [
        make_ledger_range(2000, -(1 << 61), 1 << 62, "chat", 10),
        make_ledger_range(2001, 300, 1 << 20, "chat", 0),
    ]
    return rows + rng.sample(rows, 20)


def _generate_stored_counts(rng: Random, ledger: list[Range]) -> list[tuple]:
    def generate_word_counts() -> list[tuple[str, int]]:
        return [
            (word, rng.choice([1, 2, 40, 0, -5]))
            for word in rng.sample(sorted(set(WORDS))[:-3], 6)
        ]

    shared = generate_word_counts()
    max_counts = [("the", (1 << 31) - 1)] * 3
    batches = {
        1: shared,
        2: shared + shared[:2],
        3: shared[1:],
        4: max_counts,
        5: max_counts[:1],
        9000: shared[::-1],
    }
    batches |= {
        batch_id: generate_word_counts()
        for batch_id in (40, 1015, 1020, 1024, 2000, ledger[-1].batch_id, 5003)
    }
    timestamps = [
        at(days=-3),
        at(days=-1),
        at(hours=4) - ONE_MICROSECOND,
        at(hours=4),
        at(hours=5),
    ]
    return [
        (batch_id, timestamps[batch_index % len(timestamps)], word, count)
        for batch_index, (batch_id, word_counts) in enumerate(batches.items())
        for word, count in word_counts
    ]


def _generate_polls(rng: Random) -> list[tuple]:
    def sample_offset(start: int) -> int | None:
        return rng.choice([None, start, start + 100, start + 400, start + 900])

    rows = [
        (
            topic,
            partition,
            at(minutes=minute),
            sample_offset(start),
            sample_offset(start),
        )
        for (topic, partition), start in PARTITIONS.items()
        for minute in (-5, 0, 1, 59, 60, 180, 181, 400)
    ]
    return [*rows, *rng.sample(rows, 10), ("unreachable", 0, at(hours=1), None, None)]


def _generate_wire_records(rng: Random) -> list[tuple]:
    # Synthetic byte fragments, including deliberately malformed UTF-8.
    fragments = [
        b"a",
        b" ",
        b"  ",
        b"\x00",
        b"\xff",
        b"\xc3",
        b"\xe2\x82",
        *map(str.encode, "\ufeff\ufffdé"),
    ]

    def generate_field() -> bytes | None:
        return (
            None
            if rng.random() < 0.15
            else b"".join(rng.choices(fragments, k=rng.randint(0, 5)))
        )

    rows = [
        (
            "wire",
            offset % 2,
            offset,
            at(seconds=offset),
            generate_field(),
            generate_field(),
        )
        for offset in range(200)
    ]
    return rows + rows[:15]


def _generate_dump_lines(rng: Random) -> list[tuple]:
    field_values = {
        "topic": ["a", "A", "тема"] * 4 + ["", 7, None],
        "partition_id": [0, 1] * 8 + [-1, "0", 1.0, None],
        "msg_offset": [0, 1, (1 << 63) - 1] * 5 + [1 << 63, 2.5, True],
        "ts": ["2024-02-29T23:59:59.999Z", None] * 6
        + ["2023-02-29T00:00:00.000Z", "2024-03-03T18:00:05Z", 5],
        "key": ["k", "", None] * 4 + [0, ["k"]],
        "value": ["a b", "é  \n", "", " ", None] * 3 + [{"text": "a"}, False],
        "Topic": ["ignored", {"topic": ""}],
    }

    def generate_json_line() -> str:
        fields = [
            (name, rng.choice(values))
            for name, values in field_values.items()
            if rng.random() < 0.95
        ]
        return json.dumps(
            dict(rng.sample(fields, len(fields))), ensure_ascii=rng.random() < 0.5
        )

    lines = [generate_json_line() for _ in range(300)]
    lines += [
        "",
        "# comment",
        "null",
        f"[{lines[0]}]",
        lines[1][:-1],
        lines[2] + " x",
        f"  {lines[3]}\t",
        *lines[:20],
    ]
    return [
        (line_id, f"file {line_id % 7}", text) for line_id, text in enumerate(lines)
    ]


def _generate_offset_store() -> list[tuple]:
    positions_by_topic = {
        "chat": ("+02", "000262100"),
        "Chat": ("0", "-20"),
        "": ("-1", "9223372036854775807"),
        "a.offset": ("2147483648", "1"),
        "never read": ("0", "100\n"),
        "edges": ("1", "8"),
        "line\nbreak": ("1", "٣"),
        "gone": ("0", None),
    }
    rows = [
        (topic + suffix, value)
        for topic, position in positions_by_topic.items()
        for suffix, value in zip((".partition", ".offset"), position, strict=True)
    ]
    return [
        *rows,
        ("half.offset", "1"),
        ("chat.OFFSET", "1"),
        ("offset", "1"),
        ("x.offset\n", "1"),
    ]


def _generate_job_settings() -> list[tuple]:
    return [
        ("plain", "host:1", "chat chat\u3000Chat\x1fedges", "words"),
        ("Plain", "host:1", "chat,Chat a.offset", "Words"),
        ("", "\u00a0", 'тема/="\\ never\u00a0read', "odd `db`.name"),
        ("../wordless", "host:1", "unreachable cha*", "words"),
        ("no brokers", "\u2028\t", "chat", "words"),
        ("no topics", "host:1", "\u1680", None),
        ("no database", "host:1", "chat", ""),
        ("nothing", None, None, None),
    ]
