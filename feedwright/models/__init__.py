"""Forecasting and prediction models trained on feed data."""
