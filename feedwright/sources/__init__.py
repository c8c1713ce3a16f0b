"""Streaming and batch sources for feeds and tables."""
