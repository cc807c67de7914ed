"""Batch jobs. Each executes plans, commits their results, and is safe to rerun."""
