"""Consistent-hash sharding with a Maglev lookup table (Eisenbud et al., "Maglev", NSDI 2016).

Rows are assigned using only built-in functions: one hash and one lookup in the broadcast table.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from wordtide.llm.frames import temp_column_name

DEFAULT_SLOTS = 65_537
# Caps the broadcast size regardless of the input.
MAX_SLOTS = 1 << 21


def build_maglev_table(
    shards: Sequence[int], n_slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Build the slot-to-shard lookup table. Shards claim their most preferred free slot in round-robin order.

    Slot counts per shard differ by at most one. A shard's preferences depend only on its id, so adding or
    removing a shard leaves most other assignments unchanged, as long as ``n_slots`` stays the same.
    """
    if not 2 <= n_slots <= MAX_SLOTS or any(
        n_slots % factor == 0 for factor in range(2, isqrt(n_slots) + 1)
    ):
        raise ValueError(
            f"the number of slots must be a prime up to {MAX_SLOTS}, not {n_slots}"
        )
    if not 0 < len(set(shards)) == len(shards) <= n_slots:
        raise ValueError(f"there must be 1 to {n_slots} shards, all different")
    table: list[int | None] = [None] * n_slots
    round_robin = cycle(
        [(shard, _preferences(shard, n_slots)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, n_slots):
        table[next(slot for slot in preferences if table[slot] is None)] = shard
    return table


def _preferences(shard: int, n_slots: int) -> Iterator[int]:
    """Return the shard's permutation of the slots. Any stride visits every slot because ``n_slots`` is prime."""
    digest = sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % n_slots
    stride = int.from_bytes(digest[8:16]) % (n_slots - 1) + 1
    return ((offset + i * stride) % n_slots for i in range(n_slots))


def assign_shards(
    df: DataFrame,
    shards: Sequence[int],
    keys: Sequence[str] = ("doc_id",),
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add each row's ``slot`` (a hash of ``keys``) and the ``shard`` that owns it, without a shuffle.

    No rows are filtered out. Rows with equal keys get the same shard, and null is treated as a regular key.
    Existing ``slot`` and ``shard`` columns are overwritten. Empty input produces an empty result.
    """
    slot_col = temp_column_name()
    shard_col = temp_column_name()
    shard_by_slot = split(
        lit(",".join(map(str, build_maglev_table(shards, n_slots)))), ","
    ).cast("array<int>")
    lookup = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_by_slot).alias(slot_col, shard_col)
    )
    row_slot = pmod(xxhash64(*keys), lit(n_slots)).cast("int")
    joined = df.join(broadcast(lookup), row_slot == col(slot_col), "left")
    return joined.withColumns({"slot": col(slot_col), "shard": col(shard_col)}).drop(
        slot_col, shard_col
    )


def write_shards(df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` to the new directory ``path``, partitioned by shard, and read it back.

    A shard that is too large for one task, for example due to a hot key, is split across several tasks.
    """
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
