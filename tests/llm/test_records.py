"""Tests for record files: binary format, sequential and indexed reads, and corruption detection."""

import struct
import zlib
from itertools import accumulate
from shutil import copytree

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.builders import read_rows
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    with_conflicting_columns,
)
from wordtide.llm import queries
from wordtide.llm.records import (
    fetch_records,
    read_index,
    read_records,
    read_shuffled,
    write_records,
)
from wordtide.llm.tokens import DocumentEncoder, get_tokenizer_path

TOKENIZER = "byte_bpe_50k.json"


def build_expected_sequences(texts_by_id):
    doc_ids = sorted(texts_by_id)
    encoded = reference_token_ids(TOKENIZER, map(texts_by_id.get, doc_ids), 2)
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in encoded]
    return list(
        zip(
            doc_ids,
            accumulate(map(len, encoded), initial=0),
            map(len, encoded),
            checksums,
            encoded,
        )
    )


def append_checksum(data):
    crc = zlib.crc32(data)
    return data + struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, get_tokenizer_path(TOKENIZER), end_id=2)


@pytest.fixture(scope="module")
def written(spark, encoder, tmp_path_factory):
    """Write a dataset of edge-case rows and return its directory and expected sequences."""
    texts = {7 - 3 * i: text for i, text in enumerate(EDGE_CASE_TEXTS)}
    docs_df = documents(
        spark, [*texts.values(), "one", "other", "no id"], [*texts, -2, -2, None]
    )
    dataset_dir = tmp_path_factory.mktemp("records") / "a data set"
    write_records(
        with_conflicting_columns(docs_df, ["start", "part"]),
        encoder,
        str(dataset_dir),
        n_parts=3,
    )
    return dataset_dir, build_expected_sequences(texts)


def test_token_records_match_reference_tokenizer(spark, small_dir):
    expected = build_expected_sequences(
        {doc.doc_id: doc.text for doc in read_rows(small_dir, "documents")}
    )
    assert_rows_equal(
        queries.token_records(spark, small_dir), [row[:-1] for row in expected]
    )


def test_part_files_use_documented_frame_format_in_doc_id_order(written):
    dataset_dir, expected = written
    payloads = [
        struct.pack(f"<qB{len(token_ids)}H", doc_id, 2, *token_ids)
        for doc_id, *_, token_ids in expected
    ]
    frames = [
        append_checksum(struct.pack("<Q", len(payload))) + append_checksum(payload)
        for payload in payloads
    ]
    part_files = sorted(dataset_dir.glob("*.records"))
    assert len(part_files) == 3 and b"".join(
        part_file.read_bytes() for part_file in part_files
    ) == b"".join(frames)


def test_sequential_indexed_and_shuffled_reads_return_same_records(spark, written):
    path, expected = str(written[0]), written[1]
    assert_rows_equal(read_records(spark, path), expected)
    assert_rows_equal(
        fetch_records(read_index(spark, path).filter("doc_id = 7"), path), expected[-1:]
    )
    first, same_seed, other_seed = (
        [tuple(row) for row in read_shuffled(spark, path, seed).collect()]
        for seed in (1, 1, 2)
    )
    assert (
        first == same_seed != other_seed != expected
        and sorted(first) == sorted(other_seed) == expected
    )


@pytest.mark.parametrize("damage", ["length", "payload", "cut", "longer"])
def test_read_fails_on_corrupt_part_file(spark, written, tmp_path, damage):
    part_file = min(copytree(written[0], tmp_path / "copy").glob("*.records"))
    data = part_file.read_bytes()
    # Synthetic test data, corrupted on purpose.
    corrupted = {
        "length": data[:7] + b"\x7f" + data[8:],
        "payload": data[:20] + b"\x04" + data[21:],
    }
    part_file.write_bytes(
        {**corrupted, "cut": data[:-3], "longer": data + data}[damage]
    )
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_records(spark, str(part_file.parent)).count()


def test_token_ids_wider_than_16_bits_round_trip(spark, tmp_path):
    encoder = DocumentEncoder(spark, get_tokenizer_path(TOKENIZER), end_id=70_000)
    write_records(documents(spark, ["a"]), encoder, f"{tmp_path}/wide")
    assert_rows_equal(
        read_records(spark, f"{tmp_path}/wide").select("token_ids"), [([64, 70_000],)]
    )


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(
    spark, encoder, tmp_path
):
    write_records(documents(spark, []), encoder, f"{tmp_path}/empty")
    assert_rows_equal(read_records(spark, f"{tmp_path}/empty"), [])
    with pytest.raises(FileExistsError):
        write_records(documents(spark, ["a"]), encoder, f"{tmp_path}/empty")
