"""Pipelines that apply operators to the input tables. Each stage is a DataFrame, built on first access."""
