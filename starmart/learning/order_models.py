"""Order-level models that predict delivery time and low review scores."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    xxhash64,
)

from starmart.functions.dates import days_between
from starmart.functions.money import money_sum
from starmart.learning.features import (
    feature_array,
    is_before,
    linear_score,
    clipped_log1p,
    with_feature_vector,
)
from starmart.model.fact import with_customer_state
from starmart.operators.joins import skew_join
from starmart.runtime import materialize
from starmart.schemas import DELIVERED

LOW_SCORE = 2

# Target encoding smoothing: this many average pseudo-orders shrink rare states and lanes toward the global mean.
_PRIOR_ORDERS = 20


def predict_delivery_days(
    fact: DataFrame, customers: DataFrame, sellers: DataFrame, cutoff: date
) -> DataFrame:
    """Train on orders before ``cutoff`` and return ``(order_id, actual_days, predicted_days)`` for the rest.

    Fits a ridge regression on features available at checkout: promised days, freight, item count and target encodings
    of the customer's state and the shipping lane. Days are log-transformed, so outliers cannot dominate the fit and
    need no trimming. The result is empty if there are no training orders.
    """
    delivered_items = with_customer_state(
        fact.where(col("delivery_days") >= 0), customers, "left"
    )
    orders = materialize(
        skew_join(
            delivered_items,
            sellers.select("seller_id", "seller_state"),
            "seller_id",
            "left",
        )
        .groupBy("order_id")
        .agg(
            F.max("delivery_days").alias("actual_days"),
            is_before(F.min("order_purchase_timestamp"), cutoff).alias("is_training"),
            F.max(
                days_between(
                    "order_purchase_timestamp", "order_estimated_delivery_date"
                )
            ).alias("promised_days"),
            F.max(xxhash64("customer_state")).alias("state"),
            F.max(xxhash64(lit("lane"), "seller_state", "customer_state")).alias(
                "lane"
            ),
            F.max("freight_value").alias("freight"),
            count("*").alias("items"),
        )
        .withColumn("label", clipped_log1p("actual_days"))
    )
    global_mean = orders.where("is_training").agg(avg("label")).first()[0]
    if global_mean is None:
        return orders.limit(0).select(
            "order_id", "actual_days", lit(0.0).alias("predicted_days")
        )

    location_labels = orders.where("is_training").select(
        explode(array("state", "lane")).alias("place"), "label"
    )
    smoothed_delay = F.sum(col("label") - global_mean) / (count("*") + _PRIOR_ORDERS)
    target_encodings = materialize(
        location_labels.groupBy("place").agg(smoothed_delay.alias("delay"))
    )
    encoded_orders = orders
    for join_key in ("state", "lane"):
        encoded_orders = skew_join(
            encoded_orders,
            target_encodings.toDF(join_key, f"{join_key}_delay"),
            join_key,
            "left",
        )
    features = feature_array(
        [
            clipped_log1p("promised_days"),
            col("promised_days").isNull(),
            coalesce("state_delay", lit(0.0)),
            coalesce("lane_delay", lit(0.0)),
            clipped_log1p("freight"),
            clipped_log1p("items"),
        ]
    )
    dataset = encoded_orders.select(
        "order_id", "actual_days", "is_training", "label", features
    )
    model = LinearRegression(solver="normal", regParam=0.001).fit(
        with_feature_vector(dataset.where("is_training"))
    )
    predicted_days = greatest(expm1(linear_score(model)), lit(0.0)).alias(
        "predicted_days"
    )
    return dataset.where(~col("is_training")).select(
        "order_id", "actual_days", predicted_days
    )


def predict_low_reviews(fact: DataFrame, cutoff: date) -> DataFrame:
    """Train on reviewed orders before ``cutoff`` and return ``(order_id, is_low, low_probability)`` for the rest.

    Fits a logistic regression on delivery performance and order size. Orders without a review are excluded. The
    result is empty unless the training set contains both classes.
    """
    orders = (
        fact.where(col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(
            (F.max("review_score") <= LOW_SCORE).alias("is_low"),
            is_before(F.min("order_purchase_timestamp"), cutoff).alias("is_training"),
            bool_or(col("order_status").eqNullSafe(DELIVERED)).alias("is_delivered"),
            F.max("delivery_days").alias("days"),
            F.max(
                days_between(
                    "order_estimated_delivery_date", "order_delivered_customer_date"
                )
            ).alias("days_late"),
            money_sum("total_value").alias("value"),
            count("*").alias("items"),
        )
    )
    features = feature_array(
        [
            col("is_delivered"),
            col("days").isNull(),
            clipped_log1p("days"),
            clipped_log1p("days_late") > 0,
            clipped_log1p("days_late"),
            clipped_log1p("value"),
            clipped_log1p("items"),
        ]
    )
    dataset = materialize(orders.select("order_id", "is_low", "is_training", features))
    training_set = dataset.where("is_training").withColumn(
        "label", col("is_low").cast("double")
    )
    if not training_set.agg(F.min("label") < F.max("label")).first()[0]:
        return dataset.limit(0).select(
            "order_id", "is_low", lit(0.0).alias("low_probability")
        )
    model = LogisticRegression(regParam=1e-4, maxIter=50, tol=1e-4).fit(
        with_feature_vector(training_set)
    )
    probability = (1 / (1 + exp(-linear_score(model)))).alias("low_probability")
    return dataset.where(~col("is_training")).select("order_id", "is_low", probability)
