"""Spark session creation and configuration."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Spark's default timestamp type (INT96) is slower to write and has no statistics for data skipping.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# With artifact isolation, every session and stream gets its own class loader and recompiles all generated code.
SHARED_CODE_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

# Without eager cleanup, each iteration's shuffle files stay on disk until garbage collection releases them.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Results do not depend on these settings, so the library also works with an externally created session.
DEFAULT_SETTINGS = {
    **PARQUET_SETTINGS,
    **SHARED_CODE_SETTINGS,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run the same plans in every batch or iteration, and by default Spark caches only 100 compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_settings_locks: WeakKeyDictionary = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under spark-submit, which sets the master and application name."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master).setAppName("wordtide")
    return SparkSession.builder.config(conf=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str], only_unset: bool = False
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    With ``only_unset``, values already set on the session take precedence. A per-session lock is held for the
    whole block, so overrides from different threads are serialized.
    """
    with _settings_locks.setdefault(spark, threading.RLock()):
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                if previous_settings[key] is None or not only_unset:
                    spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
