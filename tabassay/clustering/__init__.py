"""Clustering algorithms and cluster evaluation."""
