"""Forecasting and inference from historical data."""
