"""Spark session setup."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# None of these affect results. Sizing (memory, shuffle partitions) is left to the cluster.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per (session, setting): the original value keyed by None, then each active context's override.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(overrides or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring them on exit.

    Overrides are visible to all threads sharing the session, so use this only for performance
    tuning. Contexts in different threads may overlap in any order; the most recently entered
    active context takes precedence.
    """
    token = object()
    with _overrides_lock:
        for name, value in values.items():
            if (spark, name) not in _overrides:
                _overrides[spark, name] = {None: spark.conf.get(name, None)}
            _overrides[spark, name][token] = str(value)
            spark.conf.set(name, str(value))
    try:
        yield
    finally:
        with _overrides_lock:
            for name in values:
                _release_override(spark, name, token)


def _release_override(spark: SparkSession, name: str, token: object) -> None:
    layers = _overrides[spark, name]
    del layers[token]
    if len(layers) == 1:
        del _overrides[spark, name]
    value = next(reversed(layers.values()))
    if value is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, value)
