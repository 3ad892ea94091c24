"""Batch job entry points. Each takes inputs, an output directory and a run date, and publishes results."""
