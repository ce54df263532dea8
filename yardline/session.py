"""Session settings and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all time arithmetic, adaptive query
# execution for runtime re-planning (partition coalescing, skew-join splits and
# broadcast conversion from measured sizes), and last-wins for repeated JSON
# keys when a payload is parsed into a map.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def _shared_folder(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    return value or None


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether the session names a shared folder."""
    return _shared_folder(spark) is not None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, model files and stored tables go below it, so every
    executor (and a restarted driver) sees them.  Raises if the session names
    none: a machine-local fallback would not survive a lost executor.
    """
    value = _shared_folder(spark)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return value.rstrip("/")
