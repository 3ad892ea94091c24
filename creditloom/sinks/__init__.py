"""Output sinks. Output is immutable: new versions supersede old ones, and nothing is overwritten or deleted."""
