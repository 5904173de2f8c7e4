"""Distribute this package to executors for the few jobs that run Python there."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tallygrove.sources.scratch import write_shared_file

PACKAGE_DIR = Path(__file__).resolve().parent

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and distribute them to all current and future executors, once per application.

    A package loaded from an archive is skipped: it came through ``--py-files``, so the executors already have it.
    """
    context = spark.sparkContext
    with _lock:
        if context in _shipped_contexts or not PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(
            zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in sorted(PACKAGE_DIR.rglob("*.py")):
                archive.write(source, source.relative_to(PACKAGE_DIR.parent))
        context.addPyFile(
            write_shared_file(
                spark,
                f"{PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip",
                zip_buffer.getvalue(),
            )
        )
        _shipped_contexts.add(context)
