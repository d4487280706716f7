"""Delivery time and freight by route and by distance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, struct, try_divide, when

from starmart.functions.dates import days_between
from starmart.functions.geo import great_circle_km
from starmart.functions.money import money_mean
from starmart.functions.parsing import parse_number
from starmart.model.fact import with_customer_state
from starmart.operators.joins import skew_join
from starmart.operators.ranking import exact_median


def delivery_by_lane(
    fact: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute delivery time, late delivery rate and review scores per lane (seller state, customer state).

    Rows are pre-aggregated into a histogram of whole delivery days per lane, which yields the exact 90th percentile.
    Its size is bounded by the number of distinct days, even when the data is heavily skewed towards one lane.
    """
    lane_keys = ["seller_state", "customer_state"]
    shipments = skew_join(
        fact.where(col("delivery_days") >= 0),
        sellers.select("seller_id", lane_keys[0]),
        "seller_id",
    )
    is_late = (
        days_between("order_estimated_delivery_date", "order_delivered_customer_date")
        > 0
    )
    avg_inputs = {
        "late_share": is_late.cast("int"),
        "avg_score_late": when(is_late, col("review_score")),
        "avg_score_on_time": when(~is_late, col("review_score")),
    }
    histogram = (
        with_customer_state(shipments, customers)
        .groupBy(*lane_keys, "delivery_days")
        .agg(
            count("*").alias("items"),
            *(F.sum(value).alias(f"{name}_sum") for name, value in avg_inputs.items()),
            *(
                count(value).alias(f"{name}_count")
                for name, value in avg_inputs.items()
            ),
        )
    )
    lane_window = Window.partitionBy(*lane_keys)
    reaches_p90 = (
        F.sum("items").over(lane_window.orderBy("delivery_days")) * 10
        >= F.sum("items").over(lane_window) * 9
    )
    return (
        histogram.withColumn("tail_days", when(reaches_p90, col("delivery_days")))
        .groupBy(*lane_keys)
        .agg(
            F.sum("items").alias("item_count"),
            (F.sum(col("delivery_days") * col("items")) / F.sum("items")).alias(
                "avg_delivery_days"
            ),
            F.min("tail_days").alias("p90_delivery_days"),
            *(
                try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
                for name in avg_inputs
            ),
        )
    )


def compute_zip_locations(geolocation: DataFrame) -> DataFrame:
    """Return ``(zip, lat, lng)`` per zip prefix, using exact median coordinates for robustness to outliers."""
    points = geolocation.select(
        col("geolocation_zip_code_prefix").alias("zip"),
        parse_number("geolocation_lat").alias("lat"),
        parse_number("geolocation_lng").alias("lng"),
    ).where(col("zip").isNotNull() & (F.abs("lat") <= 90) & (F.abs("lng") <= 180))
    axes = ["lat", "lng"]
    medians = exact_median(
        points.unpivot("zip", axes, "axis", "degrees"), ["zip", "axis"], "degrees"
    )
    return medians.groupBy("zip").agg(
        *(F.max(when(col("axis") == axis, col("median"))).alias(axis) for axis in axes)
    )


def freight_by_distance(
    fact: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    locations: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Compute mean freight and delivery time per seller-to-customer distance band. Unknown locations get a null band."""
    routes = fact
    for party, dimension in (("seller", sellers), ("customer", customers)):
        zips = dimension.select(
            f"{party}_id", col(f"{party}_zip_code_prefix").alias("zip")
        )
        coordinates = skew_join(zips, locations, "zip").select(
            f"{party}_id", struct("lat", "lng").alias(party)
        )
        routes = skew_join(routes, coordinates, f"{party}_id", "left")
    distance = great_circle_km(
        "seller.lat", "seller.lng", "customer.lat", "customer.lng"
    )
    return routes.groupBy(
        (floor(distance / band_km) * band_km).cast("int").alias("band_km")
    ).agg(
        count("*").alias("item_count"),
        money_mean("freight_value").alias("avg_freight"),
        avg("delivery_days").alias("avg_delivery_days"),
    )
