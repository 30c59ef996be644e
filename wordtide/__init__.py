"""Word counts over message streams on Spark, with offset tracking, audits and repairs."""

__version__ = "0.2.0"
