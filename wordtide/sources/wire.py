"""Decode raw broker records with binary keys and payloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordtide.functions.text import decode_utf8, is_ill_formed


def decode_records(records: DataFrame) -> DataFrame:
    """Decode the key and payload of a batch or streaming DataFrame as UTF-8.

    No records are dropped: malformed bytes are replaced with U+FFFD and the record is flagged as ``damaged``.
    """
    key = col("key_bytes")
    payload = col("payload_bytes")
    malformed = is_ill_formed(key) | is_ill_formed(payload)
    decoded = records.withColumns(
        {
            "msg_key": decode_utf8(key),
            "payload": decode_utf8(payload),
            "damaged": malformed,
        }
    )
    return decoded.drop("key_bytes", "payload_bytes")
