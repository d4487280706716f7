"""Queries that run each streaming job over a data folder's source tables in batches and return the final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import money_sum
from starmart.model.fact import filter_by_status
from starmart.model.star import StarModel
from starmart.runtime import run_concurrently, create_scratch_folder
from starmart.schemas import CLEAN_ORDER_SCHEMA, FACT, MONTH_COLUMNS, STAR_SCHEMAS
from starmart.sources import storage
from starmart.sources.catalog import Warehouse
from starmart.sources.datasets import read_source
from starmart.sources.parquet import monthly_table
from starmart.sources.stage import unpack_lines
from starmart.streaming import order_feed, sales, sessions
