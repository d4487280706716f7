"""A marketplace data warehouse on Spark: clean, model, load, validate and analyse order data."""

__version__ = "0.1.0"
