"""Strict integer conversions that behave the same with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, greatest, lit, raise_error, when

# Matches only ASCII digits with an optional sign. The \z anchor also rejects a trailing newline.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def checked_int32(count: Column) -> Column:
    """Cast a count to a 32-bit integer, failing the job on overflow instead of wrapping around."""
    error_message = concat(
        lit("the count "), count.cast("string"), lit(" does not fit 32 bits")
    )
    return coalesce(count.try_cast("int"), raise_error(error_message))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse a plain integer string, returning null if it is malformed or out of range for ``data_type``."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def clamp_non_negative(value: Column) -> Column:
    """Replace negative and null values with 0."""
    return greatest(value, lit(0))
