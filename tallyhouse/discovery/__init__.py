"""Data discovery: table profiling, relationship validation and lineage."""
