"""Spark query plan utilities: size estimation, checkpointing and plan summaries."""
