"""Regression and classification models with a common fit/transform interface."""
