"""Export Parquet tables for loaders and tools that only accept CSV."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from starmart.runtime import run_concurrently, create_summary_df
from starmart.sources import storage
from starmart.sources.csv_files import EXPORT_MARKER, write_csv

logger = logging.getLogger(__name__)


def export_all(
    spark: SparkSession,
    source_root: str,
    target_root: str,
    single_file: bool = False,
    gzip: bool = False,
) -> DataFrame:
    """Export every folder of ``source_root`` as CSV to the folder of the same name in ``target_root``.

    Partition columns are included, and each folder gets a marker file so that loads preserve line breaks in values.
    A failed export is reported without stopping the others. With ``gzip``, the files are compressed.

    Returns ``(table_name, status, row_count, column_count, error)``.
    """
    if storage.qualify_path(spark, source_root) == storage.qualify_path(
        spark, target_root
    ):
        raise ValueError(
            "an export into its own source folder would replace the tables that it reads"
        )

    def export_table(name: str) -> tuple:
        try:
            df = spark.read.parquet(
                storage.escape_glob(storage.join(source_root, name))
            )
            row_count = write_csv(
                df, storage.join(target_root, name), single_file, gzip
            )
            storage.touch(spark, storage.join(target_root, name, EXPORT_MARKER))
        except (PySparkException, Py4JJavaError) as error:
            message = _root_cause(error)
            logger.warning("cannot export %s: %s", name, message)
            return name, "failed", None, None, message
        return name, "exported", row_count, len(df.columns), None

    results = run_concurrently(
        spark, export_table, storage.list_folders(spark, source_root)
    )
    schema = "table_name string, status string, row_count bigint, column_count int, error string"
    return create_summary_df(spark, results, schema)


def _root_cause(error: Exception) -> str:
    if not isinstance(error, Py4JJavaError):
        return str(error).strip().partition("\n")[0] or type(error).__name__
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    return cause.toString().partition("\n")[0]
