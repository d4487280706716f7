"""Weekly demand forecasts per product category."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    floor,
    greatest,
    lit,
    sequence,
)

from starmart.functions.dates import days_between
from starmart.model.fact import with_category
from starmart.runtime import materialize

# Observation weights halve every HALF_LIFE_WEEKS; the trend is multiplied by TREND_DAMPING for each week ahead.
HALF_LIFE_WEEKS = 26
TREND_DAMPING = 0.9


def forecast_category_demand(
    fact: DataFrame, products: DataFrame, first_week: date, weeks: int = 8
) -> DataFrame:
    """Return forecast and actual units per category for ``weeks`` weeks from ``first_week``, which must be a Monday.

    Fits a linear trend to each category's historical weekly units, including weeks with no sales, by exponentially
    weighted least squares, then extrapolates it with a damped slope. The fit needs only two sums per category, so
    all categories are fitted in a single aggregation.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"weeks start on Monday, and {first_week} is none")
    origin = lit(first_week.isoformat()).cast("date")
    week_offset = (
        floor(days_between(origin, "order_purchase_timestamp") / 7)
        .cast("int")
        .alias("week")
    )
    weekly_units = materialize(
        with_category(fact, products)
        .groupBy("product_category_en", week_offset)
        .agg(count("*").alias("units"))
    )
    history = weekly_units.where(col("week") < 0)
    level, slope = _fit_weighted_trend(
        oldest_week=history.agg(F.min("week")).first()[0] or -1
    )
    trends = history.groupBy("product_category_en").agg(
        level.alias("level"), slope.alias("slope")
    )

    horizon = trends.withColumn("week", explode(sequence(lit(0), lit(weeks - 1))))
    damped_weeks = (1 - F.pow(TREND_DAMPING, "week")) / (1 - TREND_DAMPING)
    return horizon.join(weekly_units, ["product_category_en", "week"], "left").select(
        "product_category_en",
        date_add(origin, col("week") * 7).alias("week_start"),
        coalesce("units", lit(0)).alias("actual_units"),
        greatest(col("level") + col("slope") * damped_weeks, lit(0.0)).alias(
            "forecast_units"
        ),
    )


def _fit_weighted_trend(oldest_week: int) -> tuple[Column, Column]:
    """Return aggregate expressions for the trend's week-0 intercept and slope, fitted on weeks ``oldest_week`` to -1.

    Weeks with no sales add nothing to the sums over units, and the sums over weights are the same for every category.
    """
    weight_base = 2 ** (1 / HALF_LIFE_WEEKS)
    weights = {week: weight_base**week for week in range(oldest_week, 0)}
    total_weight = sum(weights.values())
    mean_week = sum(weight * week for week, weight in weights.items()) / total_weight
    sum_of_squares = sum(
        weight * (week - mean_week) ** 2 for week, weight in weights.items()
    )

    weighted_units = F.pow(weight_base, "week") * col("units")
    slope = (
        F.sum(weighted_units * (col("week") - mean_week)) / sum_of_squares
        if len(weights) > 1
        else lit(0.0)
    )
    return F.sum(weighted_units) / total_weight - slope * mean_week, slope
