"""SparkSession creation and default configuration for these jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Without this, Spark treats a JSON object with duplicate keys as malformed.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

SETTINGS = {
    **JSON_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A shuffled game is a few bytes but expands to many rows, so even small shuffles benefit from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Recording the Python call site of every expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_lock = threading.Lock()


def build_session(
    app_name: str = "tallygrove", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. Master, memory and parallelism come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Settings are reference-counted across threads, so each stays set until the last context using it exits.
    """
    with _lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        acquired_refs = [
            (spark, key)
            for key in settings
            if key in unset_keys or _setting_ref_counts[spark, key]
        ]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        _setting_ref_counts.update(acquired_refs)
    try:
        yield
    finally:
        with _lock:
            _setting_ref_counts.subtract(acquired_refs)
            for _, key in acquired_refs:
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)
