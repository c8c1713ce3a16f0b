"""Reusable column expressions for batch and streaming DataFrames."""
