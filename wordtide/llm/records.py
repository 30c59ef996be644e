"""Store token ids as length-delimited binary records, with an offset index for random access.

A dataset is a directory. All numbers are little-endian.

- ``part-N.records`` contains one frame per document: the payload length (8 bytes), the masked checksum of the
  length (4), the payload, and the masked checksum of the payload (4). A masked checksum is a CRC-32, rotated right by
  15 bits, plus a constant. The payload is the document id (8), the bytes per token id (1), and the token ids.
- ``part-N.index`` contains four signed 8-byte integers per frame: the document id, the frame's byte offset and
  size, and its token offset within the part.
- ``manifest`` is a Parquet table listing the parts. It is written last, so a directory without it is incomplete.

Tasks access the directory through PyArrow, so it must be on a mounted, HDFS, S3, GCS or Azure file system.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from wordtide.folder import Folder
from wordtide.llm.arrays import to_list_array, lengths_to_offsets, slice_by_size
from wordtide.llm.frames import deduplicate_by_id, stored
from wordtide.llm.tokens import DocumentEncoder, ids_crc32

LENGTH_BYTES = 8
CHECKSUM_BYTES = 4
PAYLOAD_HEADER_FORMAT = "<qB"
INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("byte_offset", "<i8"), ("n_bytes", "<i8"), ("start", "<i8")]
)
# Standard CRC mask for framed logs. Masking keeps checksums reliable for data with embedded checksums.
MASK_DELTA = 0xA282EAD8

MANIFEST_SCHEMA = "part int, n_records long, n_tokens long"
INDEX_SCHEMA = "part int, doc_id long, byte_offset long, n_bytes long, start long"
SEQUENCES_SCHEMA = (
    "doc_id long, start long, n_tokens long, ids_crc32 long, token_ids array<int>"
)
BUFFER_BYTES = 1 << 20


class CorruptRecordError(ValueError):
    """Raised when a file does not match its checksums, its index or the manifest."""


class Record(NamedTuple):
    """A tokenized document. ``start`` is its global token offset, the token count of all preceding documents."""

    doc_id: int
    start: int
    ids: np.ndarray


def serialize_frame(doc_id: int, token_ids: np.ndarray) -> bytes:
    """Serialize a document's little-endian unsigned token ids into a frame."""
    payload = (
        struct.pack(PAYLOAD_HEADER_FORMAT, doc_id, token_ids.itemsize)
        + token_ids.tobytes()
    )
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def read_frame(source: pa.NativeFile) -> tuple[int, np.ndarray]:
    """Read and verify the next frame. The length prefix is verified before it is used to read the payload."""
    payload = _read_and_verify(
        source, int.from_bytes(_read_and_verify(source, LENGTH_BYTES), "little")
    )
    doc_id, bytes_per_id = struct.unpack_from(PAYLOAD_HEADER_FORMAT, payload)
    return doc_id, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(PAYLOAD_HEADER_FORMAT)
    )


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        CHECKSUM_BYTES, "little"
    )


def _read_and_verify(source: pa.NativeFile, n_bytes: int) -> bytes:
    data = source.read(n_bytes)
    if source.read(CHECKSUM_BYTES) != _masked_checksum(data):
        raise CorruptRecordError("a frame is cut short or fails its checksum")
    return data


def write_records(
    docs: DataFrame, encoder: DocumentEncoder, path: str, n_parts: int | None = None
) -> None:
    """Tokenize ``text`` and write the dataset to the new directory ``path``, in ascending ``doc_id`` order.

    Writes at most ``n_parts`` parts, defaulting to the number of shuffle partitions. Each task writes to unique
    temporary files and renames them on completion, so a failed or duplicate attempt leaves no partial part.

    A null or empty text produces a record with only the end id, and long texts are never split across records. Rows
    with a null id are dropped, and rows are deduplicated by id, keeping the minimum text. Other columns are ignored.
    Empty input produces a dataset with no parts.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.exists():
        raise FileExistsError(f"{path} exists already")
    uri = folder.create().qualified_path()
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    partitioned = (
        texts.repartitionByRange(n_parts, "doc_id")
        if n_parts
        else texts.repartitionByRange("doc_id")
    )
    sorted_texts = partitioned.sortWithinPartitions("doc_id")
    parts = stored(
        sorted_texts.mapInArrow(
            lambda batches: _write_part(batches, encoder, uri), MANIFEST_SCHEMA
        )
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    (folder / "manifest").write(parts.withColumn("start", token_offset))


def _write_part(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, uri: str
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    part = TaskContext.get().partitionId()
    fs, folder = _resolve_file_system(uri)
    tmp_path = f"{folder}/.draft-{uuid4().hex}"
    id_dtype = "<u2" if encoder.highest_id < 1 << 16 else "<u4"
    n_records = n_bytes = n_tokens = 0
    with fs.open_output_stream(f"{tmp_path}.records") as records, fs.open_output_stream(
        f"{tmp_path}.index"
    ) as index:
        for batch in chain([first_batch], batches):
            for row_slice, ids, offsets in encoder.encode(batch["text"]):
                doc_ids, ids = batch["doc_id"][row_slice].to_numpy(), ids.astype(
                    id_dtype
                )
                frames = [
                    serialize_frame(doc_id, ids[start:end])
                    for doc_id, (start, end) in zip(doc_ids, pairwise(offsets))
                ]
                byte_offsets = n_bytes + lengths_to_offsets(
                    [len(frame) for frame in frames]
                )
                entries = [
                    doc_ids,
                    byte_offsets[:-1],
                    np.diff(byte_offsets),
                    n_tokens + offsets[:-1],
                ]
                records.write(b"".join(frames))
                index.write(
                    np.rec.fromarrays(entries, dtype=INDEX_ENTRY_DTYPE).tobytes()
                )
                n_records, n_bytes, n_tokens = (
                    n_records + len(frames),
                    byte_offsets[-1],
                    n_tokens + len(ids),
                )
    for extension in ("records", "index"):
        fs.move(f"{tmp_path}.{extension}", _part_path(folder, part, extension))
    yield pa.record_batch(
        {
            "part": pa.array([part], pa.int32()),
            "n_records": [n_records],
            "n_tokens": [n_tokens],
        }
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records by scanning each part sequentially.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens``, ``ids_crc32`` and ``token_ids``.
    A corrupt or truncated part fails the job with ``CorruptRecordError``.
    """
    uri = Folder(spark, path).qualified_path()

    def scan_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _to_record_batches(_scan_part(uri, **part))

    return _read_manifest(spark, path).mapInArrow(scan_parts, SEQUENCES_SCHEMA)


def _scan_part(
    uri: str, part: int, n_records: int, n_tokens: int, start: int
) -> Iterator[Record]:
    fs, folder = _resolve_file_system(uri)
    expected_end = start + n_tokens
    with fs.open_input_stream(
        _part_path(folder, part, "records"), buffer_size=BUFFER_BYTES
    ) as source:
        for _ in range(n_records):
            doc_id, ids = read_frame(source)
            yield Record(doc_id, start, ids)
            start += len(ids)
        if start != expected_end or source.read(1):
            raise CorruptRecordError(f"part {part} differs from the manifest")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's index entry: ``part``, ``doc_id``, ``byte_offset``, ``n_bytes`` and ``start``."""
    uri = Folder(spark, path).qualified_path()

    def load_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = _resolve_file_system(uri)
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_stream(
                _part_path(folder, part["part"], "index")
            ) as source:
                for batch_start in range(0, part["n_records"], BUFFER_BYTES):
                    n_entries = min(BUFFER_BYTES, part["n_records"] - batch_start)
                    entries = np.frombuffer(
                        source.read(n_entries * INDEX_ENTRY_DTYPE.itemsize),
                        INDEX_ENTRY_DTYPE,
                        n_entries,
                    )
                    columns = {
                        name: entries[name].copy() for name in INDEX_ENTRY_DTYPE.names
                    }
                    columns["start"] += part["start"]
                    yield pa.record_batch(
                        {"part": np.full(n_entries, part["part"], np.int32), **columns}
                    )

    return _read_manifest(spark, path).mapInArrow(load_entries, INDEX_SCHEMA)


def fetch_records(entries: DataFrame, path: str) -> DataFrame:
    """Fetch the records for the given ``read_index`` rows, in input order and with the ``read_records`` schema."""
    uri = Folder(entries.sparkSession, path).qualified_path()

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["n_bytes"].to_numpy(), 32 * BUFFER_BYTES
            ):
                yield from _to_record_batches(
                    _read_indexed_records(uri, batch[row_slice].to_pylist())
                )

    return entries.select("part", *INDEX_ENTRY_DTYPE.names).mapInArrow(
        fetch_batches, SEQUENCES_SCHEMA
    )


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Read all records in an order determined only by ``seed``. Shuffles the index entries, not the token ids."""
    sort_key = xxhash64(lit(seed), "doc_id")
    return fetch_records(read_index(spark, path).orderBy(sort_key, "doc_id"), path)


def _read_indexed_records(uri: str, entries: list[dict]) -> list[Record]:
    """Open each part once and read the requested frames in offset order."""
    fs, folder = _resolve_file_system(uri)
    records_by_id = {}
    sorted_entries = sorted(
        entries, key=lambda entry: (entry["part"], entry["byte_offset"])
    )
    for part, part_entries in groupby(sorted_entries, key=lambda entry: entry["part"]):
        with fs.open_input_file(_part_path(folder, part, "records")) as source:
            for entry in part_entries:
                doc_id, ids = read_frame(
                    pa.BufferReader(
                        source.read_at(entry["n_bytes"], entry["byte_offset"])
                    )
                )
                if doc_id != entry["doc_id"]:
                    raise CorruptRecordError(
                        f"the index of part {part} leads to another document"
                    )
                records_by_id[doc_id] = Record(doc_id, entry["start"], ids)
    return [records_by_id[entry["doc_id"]] for entry in entries]


def _to_record_batches(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    def build_batch(buffer: list[Record]) -> pa.RecordBatch:
        doc_ids, starts, id_arrays = zip(*buffer, strict=True)
        flat_ids = np.concatenate(id_arrays).astype(np.int32)
        offsets = lengths_to_offsets([len(ids) for ids in id_arrays])
        metadata = {
            "n_tokens": np.diff(offsets),
            "ids_crc32": ids_crc32(flat_ids, offsets),
        }
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts,
                **metadata,
                "token_ids": to_list_array(flat_ids, offsets),
            }
        )

    buffer, n_bytes = [], 0
    for record in records:
        buffer.append(record)
        n_bytes += LENGTH_BYTES + record.ids.nbytes
        if n_bytes >= BUFFER_BYTES:
            yield build_batch(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield build_batch(buffer)


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest, repartitioned so that each part gets its own task."""
    parts = spark.read.schema(f"{MANIFEST_SCHEMA}, start long").parquet(
        f"{path}/manifest"
    )
    return parts.repartitionById((parts.agg(F.max("part")).first()[0] or 0) + 1, "part")


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def _part_path(folder: str, part: int, extension: str) -> str:
    return f"{folder}/part-{part:06d}.{extension}"
