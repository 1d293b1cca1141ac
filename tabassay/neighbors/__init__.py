"""Nearest-neighbour search that uses spatial partitioning to compare each point only with nearby cells."""
