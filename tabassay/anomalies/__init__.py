"""Anomaly detectors that score or flag rows."""
