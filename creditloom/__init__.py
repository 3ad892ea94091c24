"""Microfinance credit underwriting on Spark, from bureau accounts to explainable decisions."""

__version__ = "0.1.0"
