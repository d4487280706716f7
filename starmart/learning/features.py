"""Helpers for building feature columns that are finite and non-null for any input."""

import sys
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, least, lit, log1p

from starmart.functions import ColumnLike
from starmart.functions.dates import day_of


def clipped_log1p(value: ColumnLike) -> Column:
    """Return ``log(1 + value)``, treating null and negative values as 0 and infinity as the largest double."""
    return log1p(least(greatest(value, lit(0.0)), lit(sys.float_info.max)))


def feature_array(features: Sequence[Column]) -> Column:
    """Assemble numeric and boolean features into an array of doubles named ``inputs``."""
    return array(*(feature.cast("double") for feature in features)).alias("inputs")


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector column that estimators expect, built from ``inputs``."""
    return df.withColumn("features", array_to_vector(col("inputs")))


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Compute the linear predictor over ``inputs`` as a column expression, to avoid serializing the model to tasks."""
    terms = (
        col("inputs")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def is_before(timestamp: ColumnLike, cutoff: date) -> Column:
    """Return whether a timezone-naive timestamp falls before the cutoff date."""
    return day_of(timestamp) < lit(cutoff.isoformat()).cast("date")
