"""Runtime utilities for Spark jobs: shared scratch storage, materialized intermediates and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 12

# Parquet codec for large tables. Spark's default codec barely compresses IDs and amounts.
HIGH_COMPRESSION_CODEC = "zstd"

Item = TypeVar("Item")
Result = TypeVar("Result")

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    If none is configured, fall back to a temporary directory in local mode and raise an error otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"starmart_{label}_{uuid.uuid4().hex}"


def create_scratch_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    """Create an empty folder under ``parent``, which defaults to the shared folder.

    The folder is deleted when the application or the enclosing scratch scope exits.
    """
    # A custom parent may hold other data, so prefix an underscore to stop readers from treating this as a table.
    name = f"_{unique_name(label)}" if parent else unique_name(label)
    folder = storage.TemporaryFolder(spark, parent or get_shared_folder(spark), name)
    register_cleanup(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders and databases created in the block. Required for long-running jobs."""
    with ExitStack() as cleanups:
        cleanups.callback(_scope.reset, _scope.set(cleanups))
        yield


def register_cleanup(cleanup: Callable[[], object]) -> None:
    """Register ``cleanup`` to run when the enclosing :func:`scratch_scope` exits. No-op outside a scope."""
    if (cleanups := _scope.get()) is not None:
        cleanups.callback(cleanup)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back, to truncate lineage and survive executor loss.

    Unlike ``checkpoint()``, this gives the optimizer accurate size statistics. A checkpoint inherits the size
    estimate of its source plan, which multiplies with every join until computing the estimate dominates the runtime
    of an iterative job. ``compression`` defaults to the session's codec.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(folder, compression=compression)
    return spark.read.schema(rows.schema).parquet(storage.escape_glob(folder))


class IterationState:
    """Materialized state of an iterative job. Storing a new result deletes the previous result's files."""

    def __init__(self) -> None:
        self._cleanups = ExitStack()
        register_cleanup(lambda: self._cleanups.close())

    def store(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` with :func:`materialize`, invalidating the DataFrame returned by the previous call."""
        previous_cleanups, self._cleanups = self._cleanups, ExitStack()
        context = copy_context()
        context.run(_scope.set, self._cleanups)
        with previous_cleanups:
            return context.run(materialize, rows)


def write_and_count(rows: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Run ``write_fn`` and return the number of rows written, without a second pass.

    The count is observed in the write stage itself, where Spark counts a retried task only once.
    """
    observation = Observation()
    write_fn(rows.observe(observation, count("*").alias("rows")))
    return observation.get.get("rows", 0)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small tables don't leave the cluster idle.

    Results are returned in the order of ``items``. The threads inherit the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a local relation with schema ``schema_ddl`` from a few rows of job results, such as one per table."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
