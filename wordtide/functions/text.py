"""Column expressions for tokenizing and normalizing text.

Text is split into words on U+0020 only. Trailing empty tokens are dropped; leading and interior empty tokens
count as words, as does the empty string. Nulls and strings of only spaces have no words.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    collate,
    concat,
    is_valid_utf8,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring,
    when,
    xxhash64,
)

SEPARATOR = " "

# An alphanumeric token is a sequence of Unicode letters, marks and numbers.
ALPHANUMERIC_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def has_words(text: Column) -> Column:
    """Return whether the text has at least one word. The result is never null."""
    return text.isNotNull() & ((text == "") | (rtrim(text) != ""))


def words(text: Column) -> Column:
    """Split the text into an ordered array of words, or return null if it has none."""
    return when(has_words(text), split(rtrim(text), SEPARATOR))


def word_total(text: Column) -> Column:
    """Count the words in the text without materializing the word array."""
    trimmed = rtrim(text)
    n_separators = octet_length(trimmed) - octet_length(
        replace(trimmed, lit(SEPARATOR))
    )
    return when(has_words(text), n_separators + 1).otherwise(0).cast("long")


def has_non_empty_words(text: Column) -> Column:
    """Return whether the text has a non-empty word, or null for null input."""
    return rtrim(text) != ""


def filled_words(text: Column) -> Column:
    """Return the non-empty words in order."""
    return array_remove(split(text, SEPARATOR), "")


def extract_alphanumeric_tokens(text: Column) -> Column:
    """Extract tokens, treating any character other than a letter, mark or number as a delimiter."""
    return regexp_extract_all(text, lit(ALPHANUMERIC_TOKEN_PATTERN), 0)


def fold_case(text: Column) -> Column:
    """Lowercase using the default Unicode rules. The collation makes this independent of the executor's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(raw.cast("string"))


def is_ill_formed(raw: Column) -> Column:
    """Return whether the bytes are invalid UTF-8, or false for null input."""
    return raw.isNotNull() & ~is_valid_utf8(raw.cast("string"))


def safe_name(name: Column) -> Column:
    """Sanitize a name into a readable folder or table name that is valid in any file system and catalog.

    The hash suffix avoids collisions between names that differ only in case or in replaced characters.
    """
    sanitized = substring(regexp_replace(name, "[^A-Za-z0-9]+", "_"), 1, 40)
    return lower(concat(sanitized, lit("_"), F.hex(xxhash64(name))))
