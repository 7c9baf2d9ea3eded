"""Tweet sentiment classification and clustering on Spark, for batch and streaming data."""

__version__ = "0.1.0"
