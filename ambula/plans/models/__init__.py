"""Forecasting models for planning, trained on historical appointments."""
