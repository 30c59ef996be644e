"""Column expressions that represent sets of offsets as bitmaps.

A block is a range of 64 offsets starting at a multiple of 64, so any set of offsets within a block fits in
one long. Blocks make good shuffle keys: ``bit_or`` deduplicates before the shuffle, a dense log shrinks to
one row per 64 messages, and no key covers more than 64 messages regardless of partition skew.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitwise_not,
    call_function,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    when,
)

BLOCK_BITS = 6
BLOCK_SIZE = 1 << BLOCK_BITS
LAST_SLOT = BLOCK_SIZE - 1


def block_index(offset: Column) -> Column:
    """Return the index of the block containing the offset."""
    return shiftright(offset, BLOCK_BITS)


def slot_index(offset: Column) -> Column:
    """Return the offset's slot (bit position) within its block, from 0 to 63."""
    return offset.bitwiseAND(LAST_SLOT).cast("int")


def offset_at(block: Column, slot: Column | int) -> Column:
    """Return the offset for the given block and slot."""
    return shiftleft(block, BLOCK_BITS) + slot


def all_slots() -> Column:
    """Return an array of the slot indices 0 to 63."""
    return sequence(lit(0), lit(LAST_SLOT))


def has_slot(bitmap: Column, slot: Column) -> Column:
    """Return whether the bit at ``slot`` is set."""
    return bit_get(bitmap, slot) == 1


def single_slot_bitmap(slot: Column) -> Column:
    """Return a bitmap with only the bit at ``slot`` set."""
    return call_function("shiftleft", lit(1).cast("long"), slot)


def bitmap_from_slot(slot: Column) -> Column:
    """Return a bitmap with all bits at or above ``slot`` set."""
    return call_function("shiftleft", lit(-1).cast("long"), slot)


def bitmap_before_slot(slot: Column) -> Column:
    """Return a bitmap with all bits below ``slot`` set."""
    return bitwise_not(bitmap_from_slot(slot))


def highest_slot(bitmap: Column) -> Column:
    """Return the position of the highest set bit, or null if the bitmap is empty."""
    return when(bitmap != 0, length(F.bin(bitmap)) - 1)


def last_before(block: Column, bitmap: Column, slot: Column) -> Column:
    """Return the highest offset set in the block's bitmap before ``slot``, or null if there is none."""
    return offset_at(block, highest_slot(bitmap.bitwiseAND(bitmap_before_slot(slot))))


def range_bitmap(block: Column, first_offset: Column, last_offset: Column) -> Column:
    """Return the bitmap of an inclusive offset range clipped to the block. The range must overlap the block."""
    first_slot = slot_index(greatest(first_offset, offset_at(block, 0)))
    last_slot = slot_index(least(last_offset, offset_at(block, LAST_SLOT)))
    return bitmap_from_slot(first_slot).bitwiseAND(
        bitmap_before_slot(last_slot).bitwiseOR(single_slot_bitmap(last_slot))
    )
