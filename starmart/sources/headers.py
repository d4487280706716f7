"""Read the first line of many files on the executors, without scanning the rest of each file."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import (
    collect_list,
    ltrim,
    monotonically_increasing_id,
    struct,
)

from starmart.sources import storage

_SCAN_SETTINGS = {
    # Force one task per file: the partition size prevents splitting files and the open cost prevents combining them.
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    # AQE would optimize away an empty scan, along with its observation.
    "spark.sql.adaptive.enabled": "false",
}


def read_first_lines(
    spark: SparkSession,
    paths: Sequence[str],
    line_sep: str | None = None,
    skip_blank: bool = False,
) -> dict[str, str]:
    """Return the first line of each UTF-8 file at or under ``paths``, keyed and ordered by absolute path.

    Compressed files are supported, and files with no lines are omitted. Without ``line_sep``, any line ending is
    accepted.

    Each file is read by its own task, which the local limit stops after one line. The global limit would keep only
    one of those lines, so an observation collects them upstream of the limit.
    """
    if not paths:
        return {}
    # Use a separate session so that these settings don't affect concurrent jobs.
    session = spark.newSession()
    for setting, value in _SCAN_SETTINGS.items():
        session.conf.set(setting, value)
    file_system_options = {
        key: value
        for key, value in spark.conf.getAll.items()
        if not key.startswith("spark.")
    }
    reader = session.read.options(**file_system_options)
    lines_df = reader.text(
        [storage.escape_glob(path) for path in paths],
        lineSep=line_sep,
        recursiveFileLookup=True,
    )
    if skip_blank:
        lines_df = lines_df.where(ltrim("value") != "")

    observation = Observation()
    indexed_df = lines_df.select(
        struct("_metadata.file_path", monotonically_increasing_id(), "value").alias(
            "line"
        )
    )
    observed_df = indexed_df.observe(observation, collect_list("line").alias("lines"))
    observed_df.limit(1).write.format("noop").mode("append").save()
    first_lines: dict[str, str] = {}
    for uri, _, line in sorted(observation.get["lines"]):
        first_lines.setdefault(unquote(uri), line)
    return first_lines
