"""Readers for the source tables in a data folder. Each table is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import SOURCE_SCHEMAS
from starmart.sources import storage


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema. No file is opened until an action runs."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(_source_path(data_dir, name))


def read_source_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with the schema inferred from its files, for data profiling jobs."""
    return spark.read.parquet(_source_path(data_dir, name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the existing and newly arriving files of a source table. The table must be a folder."""
    return spark.readStream.schema(SOURCE_SCHEMAS[name]).parquet(
        _source_path(data_dir, name)
    )


def _source_path(data_dir: str, name: str) -> str:
    return storage.escape_glob(storage.join(data_dir, f"{name}.parquet"))
