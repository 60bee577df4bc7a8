"""Fundloom: cleaning, warehousing and analysis of mutual-fund data on Apache Spark."""

__version__ = "0.1.0"
