"""Retail sales pipelines on Spark: a sales topic, a first-write-wins warehouse, streaming reports and analytics."""

__version__ = "0.1.0"
