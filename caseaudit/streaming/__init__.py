"""Structured Streaming versions of the pool sizes, run history, workload matrix and audit draw."""
