"""Shelflake: a bronze, silver and gold lakehouse for a web shop's catalogue and reviews, on Spark."""

__version__ = "0.1.0"
