"""Spark session configuration for the command-line jobs. Library functions accept any session."""

import warnings
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Above this many shuffle partitions, map tasks report average block sizes, which hides data skew. The setting below
# makes them report the actual size of any block larger than the configured multiple of the median.
_MAX_ACCURATE_SHUFFLE_PARTITIONS = 2000
SKEWED_BLOCK_SETTING = "spark.shuffle.accurateBlockSkewedFactor"

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    SKEWED_BLOCK_SETTING: "5",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# The stateful streaming queries never evict keys, so store their state on disk in RocksDB instead of on the heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster size, memory and shuffle partition count are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def warn_if_skew_undetectable(spark: SparkSession) -> None:
    """Warn if the session has too many shuffle partitions for Spark to detect and split skewed ones."""
    num_partitions = spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    exceeds_limit = (
        num_partitions.isdigit()
        and int(num_partitions) > _MAX_ACCURATE_SHUFFLE_PARTITIONS
    )
    if exceeds_limit and float(spark.conf.get(SKEWED_BLOCK_SETTING, "0")) <= 0:
        warnings.warn(
            f"hot keys will not be split unless the application starts with {SKEWED_BLOCK_SETTING}=5"
        )


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a block and restore the original configuration on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
