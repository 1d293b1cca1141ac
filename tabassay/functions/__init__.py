"""Shared utilities for operators: SQL expressions, exact statistics, ordering and joins."""
