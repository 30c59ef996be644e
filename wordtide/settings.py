"""Deployment settings for the word count job."""

import re
from dataclasses import KW_ONLY, dataclass, fields

DEFAULT_INTERVAL_SECONDS = 60
MAX_FILES_PER_BATCH = 10
PREVIEW_ROWS = 10

# Matches whitespace in a setting: ASCII whitespace control characters and every Unicode separator except the three
# no-break spaces. The pattern behaves the same in Python and Spark.
WHITESPACE_PATTERN = r"[\u0009-\u000d\u001c-\u0020\u1680\u2000-\u2006\u2008-\u200a\u2028\u2029\u205f\u3000]+"

USAGE = """usage: wordtide run --brokers BROKERS --topics TOPICS --database DATABASE
  BROKERS   broker addresses as host:port, separated by commas
  TOPICS    topic names, separated by white space
  DATABASE  the database that receives the counts table"""


class SettingsError(ValueError):
    """Raised when a job's settings are invalid."""

    def __init__(self, message: str):
        super().__init__(f"{message}\n{USAGE}")


def _split_setting(setting: str | None) -> set[str]:
    return set(re.split(WHITESPACE_PATTERN, setting or "")) - {""}


@dataclass(frozen=True)
class Subscription:
    """A job's brokers, topics, trigger interval and batch size limit, validated on construction."""

    brokers: str
    topics: str
    _: KW_ONLY
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS
    max_messages_per_batch: int | None = None

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            if field.type is str and not _split_setting(value):
                raise SettingsError(f"the setting '{field.name}' is missing or blank")
            if isinstance(value, int) and value < 1:
                raise SettingsError(f"the setting '{field.name}' must be at least 1")

    @property
    def topic_names(self) -> list[str]:
        """The sorted, distinct topic names. Only whitespace is a delimiter; commas are treated as part of a name."""
        return sorted(_split_setting(self.topics))


@dataclass(frozen=True)
class JobSettings(Subscription):
    """Subscription settings plus the target table for the word counts."""

    database: str
    table: str = "word_counts"
