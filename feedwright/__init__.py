"""Capture, sequence, audit and analyse line-delimited feeds with Apache Spark."""

__version__ = "0.1.0"
