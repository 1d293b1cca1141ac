"""Preprocessing and forecasting for many time series in one job."""
