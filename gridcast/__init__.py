"""Electricity load analytics and forecasting on Apache Spark, from raw file ingestion to forecast serving."""

__version__ = "0.1.0"
