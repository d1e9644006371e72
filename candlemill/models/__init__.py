"""Forecasting models on MLlib: settings, fitting, scoring and storage."""
