"""Save and load models as single-row Parquet datasets, so a model can be trained once and reused across jobs.

These are standalone functions because the model classes are serialised to executors, which may not have this library
installed.
"""

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starmart.llm.language_id import LanguageModel
from starmart.llm.quality import QualityModel
from starmart.runtime import create_summary_df
from starmart.sources import storage

_QUALITY_MODEL_SCHEMA = "weights array<array<float>>"
_LANGUAGE_MODEL_SCHEMA = """
    languages array<string>, codewords array<array<long>>, reliability array<array<double>>, weights array<array<float>>
"""


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write the quality model to a new Parquet directory."""
    create_summary_df(
        spark, [[model.weights.tolist()]], _QUALITY_MODEL_SCHEMA
    ).write.parquet(path)


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model written by :func:`save_quality_model`. Raise ``ValueError`` for any other table."""
    (weights,) = _read_single_row(spark, path, _QUALITY_MODEL_SCHEMA)
    return QualityModel(np.array(weights, np.float32))


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the language model to a new Parquet directory."""
    row = (
        list(model.languages),
        model.codewords.tolist(),
        model.reliability.tolist(),
        model.weights.tolist(),
    )
    create_summary_df(spark, [row], _LANGUAGE_MODEL_SCHEMA).write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by :func:`save_language_model`. Raise ``ValueError`` for any other table."""
    languages, codewords, reliability, weights = _read_single_row(
        spark, path, _LANGUAGE_MODEL_SCHEMA
    )
    return LanguageModel(
        tuple(languages),
        np.array(codewords),
        np.array(reliability),
        np.array(weights, np.float32),
    )


def _read_single_row(spark: SparkSession, path: str, expected_schema: str) -> tuple:
    df = spark.read.parquet(storage.escape_glob(path))
    rows = df.take(2) if df.columns == StructType.fromDDL(expected_schema).names else []
    if len(rows) != 1:
        raise ValueError(f"{path} holds no model of this kind")
    return tuple(rows[0])
