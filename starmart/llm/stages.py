"""Run pipeline stages over a corpus directory. Each stage reads the materialized output of the previous one."""

import logging
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from starmart.llm import corpus
from starmart.runtime import IterationState, scratch_scope, write_and_count
from starmart.sources import storage

logger = logging.getLogger(__name__)

# A stage name, and a transform that takes the session, the input documents and the corpus directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_SUCCESS_MARKER = "_SUCCESS"


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str
) -> DataFrame:
    """Run all stages and return the final output, stored in scratch space.

    A stage's input is released when the stage completes, so at most two outputs are kept at a time.
    """
    docs = corpus.read_documents(spark, data_dir)
    state = IterationState()
    for _, transform in stages:
        with scratch_scope():
            docs = state.store(transform(spark, docs, data_dir))
    return docs


def resume_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, work_dir: str
) -> DataFrame:
    """Run the stages not yet completed, checkpointing each under ``work_dir``, and return the final output.

    Checkpoints are keyed by the corpus's file metadata, so a changed corpus starts a new run; changed code needs a new
    ``work_dir``, which must be outside the corpus directory. Each attempt gets its own directory, so nothing is
    overwritten.
    """
    docs = corpus.read_documents(spark, data_dir)
    run_dir = storage.join(work_dir, _version(spark, data_dir))
    for stage_number, stage in enumerate(stages, start=1):
        attempt_dir = _resolve_attempt_dir(
            spark, storage.join(run_dir, f"{stage_number}_{stage[0]}")
        )
        if not storage.exists(spark, attempt_dir):
            write_stage(spark, stage, docs, data_dir, attempt_dir)
        docs = spark.read.parquet(storage.escape_glob(attempt_dir))
    return docs


def write_stage(
    spark: SparkSession, stage: Stage, docs: DataFrame, data_dir: str, path: str
) -> None:
    """Apply one stage to ``docs``, write its output to the new directory ``path`` and log the row count."""
    name, transform = stage
    with scratch_scope():
        row_count = write_and_count(
            transform(spark, docs, data_dir), lambda df: df.write.parquet(path)
        )
    logger.info("%s wrote %d rows to %s", name, row_count, path)


def _resolve_attempt_dir(spark: SparkSession, stage_dir: str) -> str:
    for attempt in count(1):
        attempt_dir = storage.join(stage_dir, f"attempt_{attempt}")
        if not storage.exists(spark, attempt_dir) or storage.exists(
            spark, storage.join(attempt_dir, _SUCCESS_MARKER)
        ):
            return attempt_dir


def _version(spark: SparkSession, data_dir: str) -> str:
    """Hash the paths, sizes and modification times of the corpus files, without reading their contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(storage.escape_glob(data_dir))
    )
    return files.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]
