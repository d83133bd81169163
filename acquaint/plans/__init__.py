"""Distributed execution utilities: checkpointing, skew-safe joins and distributed ranking."""
