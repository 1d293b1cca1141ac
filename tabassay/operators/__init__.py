"""Table-level operations: merging, profiling, cleaning, exploring, mining and scoring."""
