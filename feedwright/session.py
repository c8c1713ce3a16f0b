"""SparkSession setup and helpers for the session configuration that the library reads."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_BYTE_UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.executor.defaultJavaOptions": "-Duser.timezone=UTC",
    # Let long-running jobs clean up the checkpoints of completed micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "5min",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Reduce planning and codegen overhead: several jobs rebuild and recompile their plans for every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the library defaults and the driver and executors set to UTC.

    Only ``settings`` is applied to an existing session. If ``master`` is omitted, it is left to ``spark-submit``.
    """
    if _has_active_session():
        return SparkSession.builder.config(map=dict(settings or {})).getOrCreate()
    builder = SparkSession.builder.appName(app_name).config(
        map=_SPARK_CONF | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    timezone_cls = spark._jvm.java.util.TimeZone
    timezone_cls.setDefault(timezone_cls.getTimeZone("UTC"))
    return spark


def _has_active_session() -> bool:
    try:
        return SparkSession.active() is not None
    except PySparkRuntimeError:
        return False


def is_local(spark: SparkSession) -> bool:
    """Return whether the application runs on a local master."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, which is negative if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", threshold).groups()
    return int(number) * _BYTE_UNITS[unit]


def require_machines_on_utc(spark: SparkSession) -> None:
    """Raise unless the executor JVMs default to UTC, as configured by ``get_session``. Does not modify any settings."""
    timezone_cls = spark._jvm.java.util.TimeZone
    if spark.sparkContext._jsc.sc().isLocal():
        zone_ids = [timezone_cls.getDefault().getID()]
    else:
        executor_zone = F.reflect(F.lit("java.time.ZoneId"), F.lit("systemDefault"))
        zone_ids = [
            zone
            for (zone,) in spark.range(spark.sparkContext.defaultParallelism)
            .select(executor_zone)
            .collect()
        ]
    for zone in set(zone_ids):
        if not timezone_cls.getTimeZone(zone).hasSameRules(
            timezone_cls.getTimeZone("UTC")
        ):
            raise RuntimeError(
                f"tasks run in the time zone {zone}; start their JVMs with -Duser.timezone=UTC"
            )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping keys that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def register_modules_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value, so they do not need to be installed on the workers."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
