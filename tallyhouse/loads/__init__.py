"""Incremental loads, corrections and exports for stored tables."""
